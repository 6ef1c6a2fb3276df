"""Factory and address tables mixed in one plant directory.

A line holding both ``factoryname`` and ``addressed`` is a factory header
and is dropped wherever it occurs.  An address line starts with an all-digit
id and a space (``<id> <name>``, trailing spaces removed); a factory line
ends with a space and an all-digit id (``<name> <id>``).  A line may be both
or neither; a route whose name would be empty does not apply.  Ids compare
as strings.  Per address id the smallest name in byte order is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators.aggregates import count_by_key, one_per_key
from linewise.operators.joins import cogroup_lists, hot_keys, lookup_join, salted_join
from linewise.operators.parsing import drop_header_lines, plant_records, route_plant_records
from linewise.operators.report import grouped_report
from linewise.operators.running import in_order, nearest_known
from linewise.operators.similar import one_edit_pairs
from linewise.session import checkpointed
from linewise.sources.lines import read_line_table, write_lines, write_tsv

TABLE = "plant_lines"
REPORT_HEADER = "factoryname\taddressname"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, TABLE)


def _records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _records_of(_lines(spark, tables_dir).select("path", "byte_offset", "line"))


def _records_of(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Address and factory records with all other columns of ``lines``, which tell copies apart."""
    addresses, factories = plant_records(lines, keep_cols=[c for c in lines.columns if c != "line"])
    return (
        addresses.withColumnRenamed("name", "addressname"),
        factories.withColumnRenamed("name", "factoryname"),
    )


def plant_lines_without_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plant lines without factory headers: ``path, byte_offset, line``."""
    return drop_header_lines(_lines(spark, tables_dir).select("path", "byte_offset", "line"))


def routed_plant_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line and applicable route: ``path, byte_offset, route, id, name``."""
    return route_plant_records(_lines(spark, tables_dir).select("path", "byte_offset", "line"))


def resolve_addresses(addresses: DataFrame) -> DataFrame:
    """One address name per id, the smallest in byte order: ``id, addressname``."""
    return one_per_key(addresses, "id", "addressname")


def address_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, addressname`` with one name per address id."""
    addresses, _ = _records(spark, tables_dir)
    return resolve_addresses(addresses)


def join_factory_addresses(addresses: DataFrame, factories: DataFrame) -> DataFrame:
    """Every factory record once with its address name, '' without one."""
    return lookup_join(factories, resolve_addresses(addresses), "id", ["addressname"], "", hot=hot_keys(factories, "id"))


def factory_address_records(lines: DataFrame) -> DataFrame:
    """``id, factoryname, addressname``: one row per factory record in any DataFrame of plant lines."""
    addresses, factories = _records_of(lines)
    return join_factory_addresses(addresses, factories).select("id", "factoryname", "addressname")


def factory_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, factoryname, addressname``: one row per factory record."""
    return factory_address_records(_lines(spark, tables_dir).select("path", "byte_offset", "line"))


def factory_address_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped report: per id a header row, then one line per factory, in order."""
    addresses, factories = _records(spark, tables_dir)
    keys = addresses.select("id").unionByName(factories.select("id"))
    rows = join_factory_addresses(addresses, factories)
    return grouped_report(keys, rows, "id", REPORT_HEADER, F.concat_ws("\t", "factoryname", "addressname"))


def factory_address_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every factory with every address of its id: ``id, factoryname, addressname``."""
    addresses, factories = _records(spark, tables_dir)
    right = addresses.select(F.col("id").alias("_aid"), "addressname")
    joined = salted_join(factories, right, "id", "_aid", hot_keys(factories, "id"))
    return joined.select("id", "factoryname", "addressname")


def plant_id_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id of either table: sorted factory names and sorted address names."""
    addresses, factories = _records(spark, tables_dir)
    return cogroup_lists(
        factories.withColumnRenamed("factoryname", "name"),
        addresses.withColumnRenamed("addressname", "name"),
        "id",
        "name",
        names=("factory_names", "address_names"),
    )


def factories_without_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factory records whose id has no address record: ``id, factoryname``."""
    addresses, factories = _records(spark, tables_dir)
    return factories.join(addresses.select("id"), "id", "left_anti").select("id", "factoryname")


def conflicting_address_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address ids with two or more distinct names: ``id, names, n_names``."""
    addresses, _ = _records(spark, tables_dir)
    names = addresses.select("id", "addressname").distinct()
    grouped = names.groupBy("id").agg(
        F.sort_array(F.collect_list("addressname")).alias("names"), F.count(F.lit(1)).alias("n_names")
    )
    return grouped.where(F.col("n_names") >= 2)


def factories_per_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factory records per address id, 0 for unused addresses: ``id, addressname, factories``."""
    addresses, factories = _records(spark, tables_dir)
    counts = count_by_key(factories, "id", "factories")
    return resolve_addresses(addresses).join(counts, "id", "left").select(
        "id", "addressname", F.coalesce("factories", F.lit(0)).cast("long").alias("factories")
    )


def _dated_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Address and factory records with ``arrival``, when their file landed; null if that is unknown."""
    files = read_line_table(spark, tables_dir, "plant_files").select("path", F.col("received_at").alias("arrival"))
    return tuple(records.join(files, "path", "left") for records in _records(spark, tables_dir))


def address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name an address id has had, in order of arrival: ``id, version, addressname, valid_from, valid_to, is_current``.

    A version begins where the name differs from the id's record before.  All records are put
    in one order and split into ranges, so an id with very many records needs no task of its own.
    """
    addresses, _ = _dated_records(spark, tables_dir)
    ordered = in_order(addresses, "id", "arrival", "path", "byte_offset")
    own = F.struct("id", "addressname")
    compared = nearest_known(ordered, own, "_before")
    versions = compared.where(F.col("_before").isNull() | (F.col("_before") != own)).withColumn("_first", F.col("_before.id").isNull() | (F.col("_before.id") != F.col("id"))).drop("_before")
    # a version's number is its place among all versions, counted from its id's first one
    numbered = in_order(versions.drop("_row", "_bucket"), "id", "arrival", "path", "byte_offset")
    sizes = numbered.groupBy("_bucket").agg(F.min("_row").alias("_start"), F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # one row per range: a proven bound for the broadcast
    places = F.broadcast(sizes.select("_bucket", (before - F.col("_start")).alias("_shift")))
    numbered = numbered.join(places, "_bucket").withColumn("_place", F.col("_row") + F.col("_shift")).drop("_shift")
    started = nearest_known(numbered, F.when(F.col("_first"), F.col("_place")), "_started")
    following = nearest_known(started, F.struct("id", "arrival"), "_next", after=True)
    is_current = F.col("_next").isNull() | (F.col("_next.id") != F.col("id"))
    version = F.when(F.col("_first"), 1).otherwise(F.col("_place") - F.col("_started") + 1)
    return following.select(
        "id", version.cast("int").alias("version"), "addressname", F.col("arrival").alias("valid_from"),
        F.when(~is_current, F.col("_next.arrival")).alias("valid_to"), is_current.alias("is_current"))


def factory_address_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every factory with the address in force when its file landed: ``path, byte_offset, id, factoryname, addressname``.

    Addresses and factories are put in one order, addresses first among those that arrived
    together, and a factory takes the last address before it if that has its id.
    """
    addresses, factories = _dated_records(spark, tables_dir)
    events = addresses.select("*", F.lit(None).cast("string").alias("factoryname")).unionByName(
        factories.select("*", F.lit(None).cast("string").alias("addressname")))
    ordered = in_order(events, "id", "arrival", F.col("factoryname").isNotNull(), "path", "byte_offset")
    known = nearest_known(ordered, F.when(F.col("addressname").isNotNull(), F.struct("id", "addressname")), "_address")
    name = F.when(F.col("_address.id") == F.col("id"), F.col("_address.addressname"))
    return known.where("factoryname is not null").select("path", "byte_offset", "id", "factoryname", F.coalesce(name, F.lit("")).alias("addressname"))


def similar_factory_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factory names that one inserted, deleted or replaced character makes equal: ``name_a, name_b, n_a, n_b``."""
    _, factories = _records(spark, tables_dir)
    names = checkpointed(count_by_key(factories, "factoryname"))
    pairs = one_edit_pairs(names.select("factoryname"), "factoryname")
    # names are many and long, so their counts are never sent whole to each task
    counts = lambda side: names.toDF(f"name_{side}", f"n_{side}").hint("merge")
    return pairs.toDF("name_a", "name_b").join(counts("a"), "name_a").join(counts("b"), "name_b").select("name_a", "name_b", "n_a", "n_b")


def run_factory_addresses(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write ``id<TAB>factoryname<TAB>addressname`` lines, replacing earlier output."""
    write_tsv(factory_addresses(spark, tables_dir), output_path, ["id", "factoryname", "addressname"], "overwrite", [tables_dir])


def run_factory_address_report(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the grouped report as text lines in report order, replacing earlier output."""
    report = factory_address_report(spark, tables_dir)
    write_lines(report.select("line"), output_path, "overwrite", [tables_dir])


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the line tables registered as views.

_RECORDS_CTE = """
WITH body AS (
  SELECT path, byte_offset, line FROM plant_lines
  WHERE NOT (contains(line, 'factoryname') AND contains(line, 'addressed'))),
routes AS (
  SELECT path, byte_offset, 'address' AS route,
         regexp_extract(line, '^([0-9]+) (.*)$', 1) AS id,
         rtrim(regexp_extract(line, '^([0-9]+) (.*)$', 2), ' ') AS name
  FROM body WHERE regexp_full_match(line, '([0-9]+) (.*)')
  UNION ALL
  SELECT path, byte_offset, 'factory', regexp_extract(line, '^(.*) ([0-9]+)$', 2),
         regexp_extract(line, '^(.*) ([0-9]+)$', 1)
  FROM body WHERE regexp_full_match(line, '(.*) ([0-9]+)')),
records AS (SELECT * FROM routes WHERE name <> ''),
addresses AS (SELECT id, name AS addressname FROM records WHERE route = 'address'),
factories AS (SELECT id, name AS factoryname FROM records WHERE route = 'factory'),
resolved AS (SELECT id, min(addressname) AS addressname FROM addresses GROUP BY id),
joined AS (
  SELECT f.id, f.factoryname, coalesce(r.addressname, '') AS addressname
  FROM factories f LEFT JOIN resolved r ON f.id = r.id)
"""

PLANT_LINES_WITHOUT_HEADERS_SQL = """
SELECT path, byte_offset, line FROM plant_lines
WHERE NOT (contains(line, 'factoryname') AND contains(line, 'addressed'))
"""

ROUTED_PLANT_RECORDS_SQL = _RECORDS_CTE + "SELECT path, byte_offset, route, id, name FROM records"

ADDRESS_PER_ID_SQL = _RECORDS_CTE + "SELECT id, addressname FROM resolved"

FACTORY_ADDRESSES_SQL = _RECORDS_CTE + "SELECT id, factoryname, addressname FROM joined"

FACTORY_ADDRESS_REPORT_SQL = _RECORDS_CTE + """
SELECT id, is_header, line FROM (
  SELECT DISTINCT id, true AS is_header, 'factoryname' || chr(9) || 'addressname' AS line
  FROM (SELECT id FROM addresses UNION ALL SELECT id FROM factories)
  UNION ALL
  SELECT id, false, factoryname || chr(9) || addressname FROM joined)
ORDER BY id, is_header DESC, line
"""

FACTORY_ADDRESS_PAIRS_SQL = _RECORDS_CTE + """
SELECT f.id, f.factoryname, a.addressname FROM factories f JOIN addresses a ON f.id = a.id
"""

PLANT_ID_COGROUP_SQL = _RECORDS_CTE + """
SELECT id,
  coalesce(list_sort(list(name) FILTER (WHERE route = 'factory')), []) AS factory_names,
  coalesce(list_sort(list(name) FILTER (WHERE route = 'address')), []) AS address_names
FROM records GROUP BY id
"""

FACTORIES_WITHOUT_ADDRESS_SQL = _RECORDS_CTE + """
SELECT id, factoryname FROM factories WHERE id NOT IN (SELECT id FROM addresses)
"""

CONFLICTING_ADDRESS_IDS_SQL = _RECORDS_CTE + """
SELECT id, list_sort(list(DISTINCT addressname)) AS names, CAST(count(DISTINCT addressname) AS BIGINT) AS n_names
FROM addresses GROUP BY id HAVING count(DISTINCT addressname) >= 2
"""

FACTORIES_PER_ADDRESS_SQL = _RECORDS_CTE + """
SELECT r.id, r.addressname, CAST(count(f.id) AS BIGINT) AS factories
FROM resolved r LEFT JOIN factories f ON f.id = r.id GROUP BY r.id, r.addressname
"""

_DATED_CTE = _RECORDS_CTE + """
, dated AS (SELECT r.*, f.received_at AS arrival FROM records r LEFT JOIN plant_files f USING (path))
"""

ADDRESS_HISTORY_SQL = _DATED_CTE + """
, compared AS (
  SELECT *, lag(name) OVER (PARTITION BY id ORDER BY arrival NULLS FIRST, path, byte_offset) AS earlier
  FROM dated WHERE route = 'address'),
versions AS (SELECT * FROM compared WHERE earlier IS DISTINCT FROM name)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, name AS addressname, arrival AS valid_from,
       lead(arrival) OVER w AS valid_to, lead(id) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY id ORDER BY arrival NULLS FIRST, path, byte_offset)
"""

FACTORY_ADDRESS_AS_OF_SQL = _DATED_CTE + """
SELECT f.path, f.byte_offset, f.id, f.name AS factoryname, coalesce((
  SELECT max_by(a.name, (coalesce(a.arrival, TIMESTAMP '0001-01-01'), a.path, a.byte_offset)) FROM dated a
  WHERE a.route = 'address' AND a.id = f.id AND coalesce(a.arrival, TIMESTAMP '0001-01-01') <= coalesce(f.arrival, TIMESTAMP '0001-01-01')), '') AS addressname
FROM dated f WHERE f.route = 'factory'
"""

SIMILAR_FACTORY_NAMES_SQL = _RECORDS_CTE + """
, named AS (SELECT factoryname AS name, count(*) AS n, length(factoryname) AS size FROM factories GROUP BY ALL)
SELECT a.name AS name_a, b.name AS name_b, a.n AS n_a, b.n AS n_b
FROM named a JOIN named b ON a.name < b.name AND b.size BETWEEN a.size - 1 AND a.size + 1
WHERE levenshtein(a.name, b.name) = 1
"""
