"""A manifest of a dataset as a Merkle tree: one digest for all rows, and a short proof for each.

A row's leaf is the SHA-256 of its fields.  Leaves form one tree per language, in order of
their ids, and the trees' roots, in order of the languages, form the tree above them.  Every
``arity`` neighbours become the digest of theirs joined, until one is left; the last ones of a
level may be fewer.

A level is one self-join: each node computes the places of its siblings and meets them there
by equality, and the first of each group then emits the parent.  Levels are written as they
are built.  Proofs are joined from the top down, so what neighbours share moves once for all
of them: a node gets its parent's proof and puts its own siblings before it.

A proof is text: a step for each level, ``;`` between steps, and in a step the siblings'
digests with ``,`` where the row's own digest belongs.  To fold it is to put the digest in
that place and take the digest of the step, again and again (see ``folded``).

Null languages and ids come first.  Rows of one id are ordered by their leaves, so repeated
rows each have a place, and the result doesn't depend on how rows are stored.  An empty table
has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.session import fresh_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(values: Sequence[Column]) -> Column:
    """The digest of a row's values, each with its length in bytes, so that none can pass for another."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts])


def folded(start: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    steps = F.filter(F.split(F.coalesce(proof, F.lit("")), ";"), lambda step: step != "")
    return F.aggregate(steps, start, lambda own, step: F.sha2(F.replace(step, F.lit(","), own), 256))


def siblings_digest(proof: Column) -> Column:
    """The digest of all siblings in a proof, from the leaf up."""
    return F.sha2(F.translate(F.coalesce(proof, F.lit("")), ",;", ""), 256)


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the checkpoint folder.

    A checkpoint would keep what the planner infers about its columns, which grows from level to level.
    """
    path = fresh_folder(df.sparkSession, "manifest")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place in their tree, from 0, and the width (number of nodes) of the tree.

    All trees are sorted as one, range by range, so that no tree needs a task of its own.
    """
    keys = ["tree", *order, "tie"]
    ranged = nodes.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    # the upper bits of this number are the range, the lower ones the place in it
    rows = _written(ranged.drop("tie").withColumn("row", F.monotonically_increasing_id())).withColumn("range", F.shiftright("row", 33))
    runs = rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("held"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("held").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("width"))
    return rows.join(runs, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with ``step``: their siblings' digests from left to right, a comma in their own place."""
    slot = F.col("place") % arity
    found, left, right = nodes, [], []
    for offset in range(1, arity):
        place = F.col("place").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("place") - slot + (slot + offset) % arity
        other = nodes.select("tree", F.col("place").alias("wanted"), F.col("digest").alias(f"other{offset}"))
        found = found.withColumn("wanted", place).join(other, ["tree", "wanted"], "left").drop("wanted")
        wraps, sibling = slot + offset >= arity, F.coalesce(f"other{offset}", F.lit(""))
        left.append(F.when(wraps, sibling).otherwise(""))
        right.append(F.when(wraps, "").otherwise(sibling))
    return found.withColumn("step", F.concat(*left, F.lit(","), *right)).drop(*[f"other{offset}" for offset in range(1, arity)])


def _levels(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees from the leaves up, and each tree's root with its height."""
    widest = leaves.agg(F.max("width")).first()[0] or 0
    root = lambda nodes, height: nodes.where("width = 1").select("tree", "digest", F.lit(height).alias("height"))
    levels, nodes, roots = [], leaves, root(leaves, 0)
    while widest > 1:
        levels.append(_written(_with_siblings(nodes.where("width > 1"), arity)))
        nodes = levels[-1].where(F.col("place") % arity == 0).select(
            "tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("width") / arity).alias("width"),
            F.sha2(F.replace("step", F.lit(","), F.col("digest")), 256).alias("digest"))
        roots = roots.union(root(nodes, len(levels)))
        widest = -(-widest // arity)
    return levels, roots


def _proofs(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The leaves with their proofs and what else ``above`` (tree, height, proof, ...) says of their trees."""
    rest = [c for c in above.columns if c not in ("tree", "height", "proof")]
    tops = lambda height: above.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("parent"), F.col("proof").alias("higher"), *rest)
    known = None
    for height in range(len(levels), 0, -1):
        known = tops(height) if known is None else tops(height).union(known.select("tree", F.col("place").alias("parent"), F.col("proof").alias("higher"), *rest))
        nodes = levels[height - 1].withColumn("parent", F.floor(F.col("place") / arity))
        known = nodes.join(known, ["tree", "parent"]).withColumn("proof", F.concat_ws(";", "step", "higher")).drop("parent", "step", "higher")
        known = _written(known) if height > 1 else known
    lone = leaves.where("width = 1").join(tops(0).drop("parent"), "tree").withColumnRenamed("higher", "proof")
    return lone if known is None else known.unionByName(lone)


def manifest(leaves: DataFrame, order: str, arity: int = 2) -> DataFrame:
    """``leaves`` (tree, digest, ``order`` and others) with subroot, root and proof.

    ``tree`` is text without nulls and names the tree that a leaf belongs to.
    """
    placed = _written(_placed(leaves, order, "digest"))
    levels, roots = _levels(placed, arity)
    subroots = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.col("height").alias("below"))
    subroots = _written(_placed(subroots, "name"))
    upper, root = _levels(subroots, arity)
    whole = root.select("tree", "height", F.lit(None).cast("string").alias("proof"), F.col("digest").alias("root"))
    above = _written(_proofs(subroots, upper, whole, arity).select(
        F.col("name").alias("tree"), F.col("below").alias("height"), "proof", F.col("digest").alias("subroot"), "root"))
    return _proofs(placed, levels, above, arity).select(*leaves.columns, "subroot", "root", "proof")


def audited(rows: DataFrame, arity: int = 2) -> DataFrame:
    """Check each row as it was found against the manifest of the rows as they were filed.

    ``rows`` has the fields as filed, and ``found``, a struct of the same fields as they are now,
    null where nothing changed.  Returns doc_id, leaf, subroot, root, proof_sha256 (all of the
    filed rows), folded_root (from the found row and its proof) and verified.
    """
    filed = leaf([F.col(f) for f in FIELDS])
    now = F.when(F.col("found").isNotNull(), leaf([F.col("found")[f] for f in FIELDS]))
    tree = F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), F.col("lang")))
    leaves = rows.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), filed.alias("digest"), now.alias("now"))
    proved = manifest(leaves, "doc_id", arity).withColumn("folded_root", folded(F.coalesce("now", "digest"), F.col("proof")))
    return proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
