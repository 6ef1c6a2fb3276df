"""Distinct lines, line frequencies and line numbering over log lines.

Lines compare exactly: no trimming, case folding or Unicode normalisation,
and the empty line is a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions.text import tokens
from linewise.operators.aggregates import count_by_key, distinct_records, frequent
from linewise.operators.joins import hot_keys, salted_join
from linewise.operators.ordering import dense_number, sort_by_key
from linewise.operators.sets import union_distinct
from linewise.session import checkpointed, fresh_folder
from linewise.sources.lines import read_directory, read_line_table, read_lines, write_lines

TABLE = "log_lines"
# An activity mark: a day, blanks or tabs, and a tag.
MARK_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[ \t]+([^ \t]+)"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, TABLE)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line of any DataFrame of lines once: ``line``."""
    return distinct_records(lines.select("line"))


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line once: ``line``."""
    return distinct_lines(_lines(spark, tables_dir))


def line_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows hold each distinct line: ``line, n``."""
    return count_by_key(_lines(spark, tables_dir).select("line"), "line")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines held by at least two rows, with their counts: ``line, n``."""
    return frequent(_lines(spark, tables_dir).select("line"), "line", 2)


def sorted_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines in ascending UTF-8 byte order (the empty line first)."""
    return sort_by_key(deduplicate_lines(spark, tables_dir), "line")


def union_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines of the log and text folders together: ``line``.

    The two folders are merged as one input and repeats within and across
    them are removed, as when two directories feed one de-duplication run.
    """
    logs = _lines(spark, tables_dir).select("line")
    texts = read_line_table(spark, tables_dir, "text_lines").select("line")
    return union_distinct(logs, texts)


def numbered_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dictionary of line values: ``position, line`` with positions 1..D in byte order."""
    return dense_number(_lines(spark, tables_dir).select("line"), "line")


def approx_distinct_lines(spark: SparkSession, tables_dir: str, relative_sd: float = 0.0125) -> DataFrame:
    """Estimated number of distinct lines (HyperLogLog++, about 1.2% standard error; 5% is about four of them)."""
    lines = _lines(spark, tables_dir).select("line")
    return lines.agg(F.approx_count_distinct("line", rsd=relative_sd).cast("long").alias("distinct_lines"))


def write_line_files(lines: DataFrame, output_path: str, mode: str = "errorifexists") -> None:
    """Write a line table back as text files, each source file's lines together in offset order.

    Rows are range-partitioned on (path, byte_offset), so a very large source
    file is spread over several output files while keeping its order; a
    random last key splits even many re-delivered copies of one line.
    """
    keyed = lines.withColumn("_tie", F.rand(29))
    ordered = keyed.repartitionByRange("path", "byte_offset", "_tie").sortWithinPartitions("path", "byte_offset", "_tie")
    write_lines(ordered.select("line"), output_path, mode)


def lines_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log lines as a fresh directory of text files and read it back: ``line``."""
    target = fresh_folder(spark, "round-trip")
    write_line_files(_lines(spark, tables_dir).select("path", "byte_offset", "line"), target)
    return read_lines(spark, target, separator="\n")


def _mark(part: int) -> Column:
    return F.regexp_extract("line", MARK_PATTERN, part)


def _marked_day() -> Column:
    """The day of a line that is an activity mark, null for any other line."""
    day = _mark(1).try_cast("date")
    return F.when(day >= F.lit("0001-01-01").cast("date"), day)


def log_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that don't start with a calendar day and a tag: ``path, byte_offset, line``."""
    return _lines(spark, tables_dir).where(_marked_day().isNull()).select("path", "byte_offset", "line")


def tag_activity_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of days on which a tag was active: ``tag, first_day, last_day, n_days``.

    Marks are reduced to distinct days per tag before they are put in order, so the most
    active tag has no more rows than there are days.
    """
    days = _lines(spark, tables_dir).select(_mark(2).alias("tag"), _marked_day().alias("day")).where("day is not null").distinct()
    number = F.row_number().over(Window.partitionBy("tag").orderBy("day"))
    spells = days.withColumn("_run", F.unix_date("day") - number).groupBy("tag", "_run")
    return spells.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_days")).drop("_run")


def log_line_templates(spark: SparkSession, tables_dir: str, least_lines: int = 10, least_share: float = 0.01) -> DataFrame:
    """The patterns of the log, its varying parts replaced by ``<*>``: ``template, n, example``.

    Among lines with the same number of tokens, a token stays where at least ``least_share`` of
    them, and ``least_lines``, have it in that place.  So at most 1 / ``least_share`` tokens stay in
    a place, whatever the log's size.  Repeated lines are counted first and handled once.
    """
    counted = count_by_key(_lines(spark, tables_dir).select("line"), "line").select("line", "n", tokens("line").alias("tokens"))
    # read three times, and much smaller than the log
    counted = checkpointed(counted.withColumn("size", F.size("tokens")).where("size > 0"))
    classes = counted.groupBy("size").agg(F.sum("n").alias("_all"))
    held = counted.select("size", "n", F.posexplode("tokens").alias("place", "token")).groupBy("size", "place", "token").agg(F.sum("n").alias("_held"))
    kept = held.join(classes, "size").where((F.col("_held") >= least_lines) & (F.col("_held") >= least_share * F.col("_all")))
    places = kept.groupBy("size", "place").agg(F.collect_list("token").alias("tokens"))
    constants = places.groupBy(F.col("size").alias("_size")).agg(F.map_from_entries(F.collect_list(F.struct("place", "tokens"))).alias("_constant"))
    joined = salted_join(counted, constants, "size", "_size", hot_keys(counted, "size"), "left")
    stays = lambda token, place: F.coalesce(F.array_contains(F.element_at("_constant", place), token), F.lit(False))
    template = F.array_join(F.transform("tokens", lambda token, place: F.when(stays(token, place), token).otherwise("<*>")), " ")
    return joined.groupBy(template.alias("template")).agg(F.sum("n").alias("n"), F.min("line").alias("example"))


def run_deduplicate_lines(spark: SparkSession, input_dir: str, output_path: str) -> None:
    """Distinct lines of every text file under ``input_dir``, replacing earlier output."""
    write_lines(distinct_records(read_directory(spark, input_dir)), output_path, "overwrite", [input_dir])


def run_sorted_distinct_lines(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write distinct lines in byte order; files in name order hold rows in order."""
    write_lines(sorted_distinct_lines(spark, tables_dir), output_path, "overwrite", [tables_dir])


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the line tables registered as views.

DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM log_lines"

LINE_FREQUENCIES_SQL = "SELECT line, CAST(count(*) AS BIGINT) AS n FROM log_lines GROUP BY line"

REPEATED_LINES_SQL = LINE_FREQUENCIES_SQL + " HAVING count(*) >= 2"

SORTED_DISTINCT_LINES_SQL = DISTINCT_LINES_SQL + " ORDER BY line"

NUMBERED_DISTINCT_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line) AS BIGINT) AS position, line
FROM (SELECT DISTINCT line FROM log_lines)
"""

ALL_LINES_SQL = "SELECT line FROM log_lines"

UNION_DISTINCT_LINES_SQL = "SELECT line FROM log_lines UNION SELECT line FROM text_lines"

_MARKS_CTE = r"""
WITH marks AS (
  SELECT *, regexp_extract(line, '\A([0-9]{4}-[0-9]{2}-[0-9]{2})[ \t]+([^ \t]+)', 2) AS tag,
         TRY_CAST(regexp_extract(line, '\A([0-9]{4}-[0-9]{2}-[0-9]{2})[ \t]+([^ \t]+)', 1) AS DATE) AS day
  FROM log_lines)
"""

LOG_LINE_QUARANTINE_SQL = _MARKS_CTE + "SELECT path, byte_offset, line FROM marks WHERE day IS NULL OR day < DATE '0001-01-01'"

TAG_ACTIVITY_SPELLS_SQL = _MARKS_CTE + """
, days AS (SELECT DISTINCT tag, day FROM marks WHERE day >= DATE '0001-01-01'),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY tag ORDER BY day) AS INTEGER) AS run FROM days)
SELECT tag, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS n_days FROM runs GROUP BY tag, run
"""

LOG_LINE_TEMPLATES_SQL = r"""
WITH lines AS (SELECT line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tokens, row_number() OVER () AS id FROM log_lines),
used AS (SELECT *, len(tokens) AS size, count(*) OVER (PARTITION BY len(tokens)) AS total FROM lines WHERE len(tokens) > 0),
places AS (SELECT id, line, size, total, unnest(tokens) AS token, unnest(range(size)) AS place FROM used),
marked AS (SELECT *, count(*) OVER (PARTITION BY size, place, token) AS held FROM places),
templates AS (
  SELECT id, any_value(line) AS line,
         string_agg(CASE WHEN held >= 10 AND held * 100 >= total THEN token ELSE '<*>' END, ' ' ORDER BY place) AS template
  FROM marked GROUP BY id)
SELECT template, count(*) AS n, min(line) AS example FROM templates GROUP BY template
"""
