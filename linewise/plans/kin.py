"""Family relations from ``child parent`` edge lines.

An edge line loses its trailing spaces and is split at every single space;
it needs two fields (later fields are ignored, a double space gives an empty
parent).  The header ``child parent`` is an ordinary edge.  Names are opaque
and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.aggregates import count_by_key
from linewise.operators.closure import ancestors
from linewise.operators.graphs import connected_components, cycle_groups
from linewise.operators.joins import hot_keys, salted_join, two_hop_join
from linewise.operators.ordering import repeat_rows
from linewise.operators.parsing import parse_edges, quarantine_edges
from linewise.operators.sets import mirror_edges
from linewise.session import checkpointed
from linewise.sources.lines import read_line_table, write_tsv

TABLE = "kin_edges"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, TABLE)


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_edges(_lines(spark, tables_dir), keep=())


def parsed_kin_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges with their location: ``path, byte_offset, child, parent``."""
    return parse_edges(_lines(spark, tables_dir))


def kin_edge_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with fewer than two fields: ``path, byte_offset, line``."""
    return quarantine_edges(_lines(spark, tables_dir))


def kin_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge in both directions: ``node, neighbor, direction``."""
    return mirror_edges(_edges(spark, tables_dir))


def grandparent_paths(lines: DataFrame) -> DataFrame:
    """One row per two-edge path in any DataFrame of ``child parent`` lines: ``grandchild, grandparent``.

    The paths of parents with very many children are spread over several tasks, by all
    columns that ``lines`` has.
    """
    edges = parse_edges(lines, keep=[c for c in lines.columns if c != "line"])
    return two_hop_join(edges, hot=hot_keys(edges, "parent"))


def grandparents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per two-edge path: ``grandchild, grandparent``."""
    return grandparent_paths(_lines(spark, tables_dir).select("path", "byte_offset", "line"))


def _edge_runs(edges: DataFrame) -> DataFrame:
    """Repeated edges collapsed: ``child, parent, n``."""
    return count_by_key(edges, ["child", "parent"])


def _pair_counts(edges: DataFrame) -> DataFrame:
    runs = _edge_runs(edges)
    first = runs.select(F.col("child").alias("_from"), F.col("parent").alias("_via"), F.col("n").alias("_n1"))
    second = runs.select(F.col("child").alias("_mid"), F.col("parent").alias("_to"), F.col("n").alias("_n2"))
    joined = salted_join(first, second, "_via", "_mid", hot_keys(first, "_via"))
    return joined.groupBy(F.col("_from").alias("grandchild"), F.col("_to").alias("grandparent")).agg(
        F.sum(F.col("_n1") * F.col("_n2")).alias("paths")
    )


def grandparent_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-edge paths per distinct (grandchild, grandparent): ``grandchild, grandparent, paths``."""
    return _pair_counts(_edges(spark, tables_dir))


def grandchild_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grandparent: two-edge paths and distinct grandchildren."""
    pairs = _pair_counts(_edges(spark, tables_dir))
    return pairs.groupBy("grandparent").agg(
        F.sum("paths").alias("paths"), F.count(F.lit(1)).alias("grandchildren")
    )


def great_grandparents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per three-edge path: ``great_grandchild, great_grandparent``.

    Paths are counted per distinct (start, end) pair over collapsed edges and
    expanded back into one row per path at the end.
    """
    edges = _edges(spark, tables_dir)
    # Checkpointed once: the hot-key pass and the join read it instead of
    # computing the first join twice.
    pairs = checkpointed(_pair_counts(edges))
    runs = _edge_runs(edges).select(F.col("child").alias("_mid"), F.col("parent").alias("_to"), F.col("n").alias("_n3"))
    joined = salted_join(pairs, runs, "grandparent", "_mid", hot_keys(pairs, "grandparent"))
    triples = joined.groupBy("grandchild", "_to").agg(F.sum(F.col("paths") * F.col("_n3")).alias("_paths"))
    return repeat_rows(triples.select(F.col("grandchild").alias("great_grandchild"), F.col("_to").alias("great_grandparent"), "_paths"), "_paths")


def all_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ancestor of every person with the shortest generation distance: ``person, ancestor, depth``."""
    return ancestors(_edges(spark, tables_dir))


def _named_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose child and parent both have a name, with their location."""
    return parsed_kin_edges(spark, tables_dir).where("child <> '' and parent <> ''")


def _with_group_size(people: DataFrame, group: str, size: str) -> DataFrame:
    """``people`` with the number of rows in their group; most people may be in one."""
    people = checkpointed(people)
    sizes = count_by_key(people, group, size).withColumnRenamed(group, "_group")
    return salted_join(people, sizes, group, "_group", hot_keys(people, group)).drop("_group")


def family_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone's family, all people linked by any chain of edges: ``person, family, family_size``.

    A family has the name of its smallest member.  Header lines are no edges here, since they
    would link nothing real.
    """
    edges = _named_edges(spark, tables_dir).where("not (child = 'child' and parent = 'parent')")
    people = connected_components(edges, "child", "parent").toDF("person", "family")
    return _with_group_size(people, "family", "family_size")


def kin_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People recorded as their own ancestors: ``person, cycle_group, group_size``."""
    people = cycle_groups(_named_edges(spark, tables_dir), "child", "parent").toDF("person", "cycle_group")
    return _with_group_size(people, "cycle_group", "group_size")


def kin_cycle_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that make people their own ancestors, to be corrected: ``path, byte_offset, child, parent, cycle_group``."""
    edges = _named_edges(spark, tables_dir)
    groups = cycle_groups(edges, "child", "parent")
    parents = groups.toDF("parent", "_parent_group")
    return edges.join(groups.toDF("child", "cycle_group"), "child").join(parents, "parent").where("cycle_group = _parent_group").select(
        "path", "byte_offset", "child", "parent", "cycle_group")


def related_couples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Couples with a common child who have a common ancestor: ``parent_a, parent_b, ancestor, distance_a, distance_b``.

    The nearest common ancestor has the smallest sum of generations; everyone is their own
    ancestor at distance 0.  Only the ancestors of people in couples are searched, and a parent
    with very many partners is spread over several tasks.
    """
    edges = checkpointed(_named_edges(spark, tables_dir).select("child", "parent").distinct())
    pairs = edges.toDF("child", "parent_a").join(edges.toDF("child", "parent_b"), "child").where("parent_a < parent_b").select("parent_a", "parent_b").distinct()
    # a number stands for both names while their ancestors are compared
    couples = checkpointed(pairs.withColumn("_couple", F.monotonically_increasing_id()))
    people = checkpointed(couples.select(F.col("parent_a").alias("person")).union(couples.select("parent_b")).distinct())
    known = ancestors(edges, people=people).union(people.select("person", F.col("person").alias("ancestor"), F.lit(0)))
    sides = [couples.select("_couple", F.col(f"parent_{side}").alias("_of"), F.lit(side).alias("_side")) for side in "ab"]
    members = checkpointed(sides[0].union(sides[1]))
    reached = salted_join(members, known, "_of", "person", hot_keys(members, "_of"))
    distance = {side: F.min(F.when(F.col("_side") == side, F.col("depth"))).alias(f"distance_{side}") for side in "ab"}
    common = reached.groupBy("_couple", "ancestor").agg(*distance.values()).where("distance_a is not null and distance_b is not null")
    nearest = F.min(F.struct((F.col("distance_a") + F.col("distance_b")).alias("sum"), "ancestor", "distance_a", "distance_b")).alias("_nearest")
    return common.groupBy("_couple").agg(nearest).join(couples, "_couple").select("parent_a", "parent_b", "_nearest.ancestor", "_nearest.distance_a", "_nearest.distance_b")


def run_grandparents(spark: SparkSession, tables_dir: str, output_path: str, quarantine_path: str | None = None) -> None:
    """Write ``grandchild<TAB>grandparent`` lines; malformed edge lines go to a quarantine."""
    if quarantine_path:
        write_tsv(kin_edge_quarantine(spark, tables_dir), quarantine_path,
                  ["path", "byte_offset", "line"], "overwrite", [tables_dir])
    write_tsv(grandparents(spark, tables_dir), output_path, ["grandchild", "grandparent"], "overwrite", [tables_dir])


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the line tables registered as views.

_EDGES_CTE = """
WITH parts AS (SELECT path, byte_offset, line, string_split(rtrim(line, ' '), ' ') AS f FROM kin_edges),
edges AS (SELECT path, byte_offset, f[1] AS child, f[2] AS parent FROM parts WHERE len(f) >= 2)
"""

PARSED_KIN_EDGES_SQL = _EDGES_CTE + "SELECT path, byte_offset, child, parent FROM edges"

KIN_EDGE_QUARANTINE_SQL = _EDGES_CTE + "SELECT path, byte_offset, line FROM parts WHERE len(f) < 2"

KIN_NEIGHBORS_SQL = _EDGES_CTE + """
SELECT child AS node, parent AS neighbor, 'out' AS direction FROM edges
UNION ALL SELECT parent, child, 'in' FROM edges
"""

GRANDPARENTS_SQL = _EDGES_CTE + """
SELECT a.child AS grandchild, b.parent AS grandparent FROM edges a JOIN edges b ON a.parent = b.child
"""

GRANDPARENT_PAIR_COUNTS_SQL = _EDGES_CTE + """
SELECT a.child AS grandchild, b.parent AS grandparent, CAST(count(*) AS BIGINT) AS paths
FROM edges a JOIN edges b ON a.parent = b.child GROUP BY 1, 2
"""

GRANDCHILD_COUNTS_SQL = _EDGES_CTE + """
SELECT b.parent AS grandparent, CAST(count(*) AS BIGINT) AS paths,
       CAST(count(DISTINCT a.child) AS BIGINT) AS grandchildren
FROM edges a JOIN edges b ON a.parent = b.child GROUP BY 1
"""

GREAT_GRANDPARENTS_SQL = _EDGES_CTE + """
SELECT a.child AS great_grandchild, c.parent AS great_grandparent
FROM edges a JOIN edges b ON a.parent = b.child JOIN edges c ON b.parent = c.child
"""

_NAMED_CTE = _EDGES_CTE + """
, named AS (SELECT * FROM edges WHERE child <> '' AND parent <> '')
"""

FAMILY_GROUPS_SQL = _NAMED_CTE.replace("WITH", "WITH RECURSIVE", 1) + """
, pairs AS (SELECT DISTINCT * FROM (
  SELECT child AS a, parent AS b FROM named WHERE NOT (child = 'child' AND parent = 'parent')
  UNION ALL SELECT parent, child FROM named WHERE NOT (child = 'child' AND parent = 'parent'))),
reach(person, family) USING KEY (person) AS (
  SELECT a, min(least(a, b)) FROM pairs GROUP BY a
  UNION
  SELECT p.a, min(r.family) FROM reach r JOIN pairs p ON p.b = r.person JOIN recurring.reach own ON own.person = p.a
  WHERE r.family < own.family GROUP BY p.a)
SELECT person, family, count(*) OVER (PARTITION BY family) AS family_size FROM reach
"""

KIN_CYCLES_SQL = _NAMED_CTE.replace("WITH", "WITH RECURSIVE", 1) + """
, steps AS (SELECT DISTINCT child, parent FROM named),
reach AS (SELECT child AS person, parent AS other FROM steps UNION SELECT r.person, s.parent FROM reach r JOIN steps s ON s.child = r.other),
looped AS (SELECT person FROM reach WHERE person = other),
mutual AS (
  SELECT a.person, min(a.other) AS cycle_group FROM reach a JOIN reach b ON a.other = b.person AND b.other = a.person
  WHERE a.person IN (SELECT person FROM looped) GROUP BY a.person)
SELECT person, cycle_group, count(*) OVER (PARTITION BY cycle_group) AS group_size FROM mutual
"""

RELATED_COUPLES_SQL = _NAMED_CTE.replace("WITH", "WITH RECURSIVE", 1) + """
, steps AS (SELECT DISTINCT child, parent FROM named),
couples AS (SELECT DISTINCT a.parent AS parent_a, b.parent AS parent_b FROM steps a JOIN steps b ON a.child = b.child AND a.parent < b.parent),
known(person, ancestor, depth) USING KEY (person, ancestor) AS (
  SELECT person, person, 0 FROM (SELECT parent_a AS person FROM couples UNION SELECT parent_b FROM couples)
  UNION
  SELECT k.person, s.parent, min(k.depth + 1)
  FROM known k JOIN steps s ON s.child = k.ancestor
  LEFT JOIN recurring.known old ON old.person = k.person AND old.ancestor = s.parent
  WHERE old.person IS NULL GROUP BY k.person, s.parent)
SELECT parent_a, parent_b, a.ancestor, a.depth AS distance_a, b.depth AS distance_b
FROM couples JOIN known a ON a.person = parent_a JOIN known b ON b.person = parent_b AND b.ancestor = a.ancestor
QUALIFY row_number() OVER (PARTITION BY parent_a, parent_b ORDER BY a.depth + b.depth, a.ancestor) = 1
"""
