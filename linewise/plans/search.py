"""A search index of text files: where each word stands, so that phrases are found without reading the files.

The tokens of a file are numbered 1, 2, 3, ... through all its lines.  The index has one row
for each file and distinct token in it: ``word, path, positions``.  It is written as a
Parquet table in folders by a hash of the word, sorted by word in each file, so that a
lookup opens one folder and skips most of what lies in it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions.text import TOKEN_PATTERN, tokens
from linewise.session import fresh_folder
from linewise.sources.lines import read_line_table, replace_output

TABLE = "text_lines"
#: Folders of an index.
BUCKETS = 64
#: Bytes of a file whose tokens one task numbers.
SPAN_BYTES = 64 << 20


def word_positions(lines: DataFrame, span_bytes: int = SPAN_BYTES) -> DataFrame:
    """``word, path, positions`` for lines with ``path`` and ``byte_offset``; repeated rows count once.

    Long files are cut into spans.  Tokens are counted per span first, so that spans are
    numbered apart and no task needs a whole file.
    """
    span = F.floor(F.col("byte_offset") / span_bytes).alias("_span")
    counts = lines.select("path", "byte_offset", span, F.size(tokens("line")).alias("_n")).distinct().groupBy("path", "_span").agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("path", "_span", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))

    # dealt by span once; removing repeats, numbering and the join then need no further shuffle
    once = lines.select("path", "byte_offset", "line", span).repartition("path", "_span").distinct().withColumn("_tokens", tokens("line"))
    up_to = Window.partitionBy("path", "_span").orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, -1)
    numbered = once.select("path", "_span", "_tokens", F.coalesce(F.sum(F.size("_tokens")).over(up_to), F.lit(0)).alias("_before"))
    found = numbered.join(starts, ["path", "_span"]).select("path", (F.col("_start") + F.col("_before") + 1).alias("_first"), F.posexplode("_tokens").alias("_at", "word"))
    return found.groupBy("word", "path").agg(F.sort_array(F.collect_list(F.col("_first") + F.col("_at"))).alias("positions"))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(postings: DataFrame, path: str, inputs: tuple[str, ...] = ()) -> None:
    """Write ``word, path, positions`` as an index at ``path``, replacing an earlier one.

    Files hold ranges of words, and a word that is in very many files is spread over several.
    """
    ordered = postings.withColumn("bucket", _bucket(F.col("word"))).repartitionByRange("bucket", "word", "path").sortWithinPartitions("bucket", "word", "path")
    replace_output(ordered, path, "parquet", inputs, partition_by=["bucket"])


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """``path, position`` of each place where the tokens of ``phrase`` follow each other, line breaks or not.

    ``index`` is a written index as read by ``spark.read.parquet``; only the folders of the
    phrase's words are read.
    """
    words = re.findall(TOKEN_PATTERN, phrase)
    if not words:
        raise ValueError("the phrase has no word")
    found = None
    for back, word in enumerate(words):
        rows = index.where((F.col("bucket") == _bucket(F.lit(word))) & (F.col("word") == word))
        rows = rows.select("path", F.expr(f"transform(positions, p -> p - {back})").alias("_starts"))
        found = rows if found is None else found.join(rows.withColumnRenamed("_starts", "_more"), "path").select("path", F.array_intersect("_starts", "_more").alias("_starts"))
    return found.select("path", F.explode("_starts").alias("position"))


def text_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each word stands in each text file, from the written index: ``word, path, positions``."""
    target = fresh_folder(spark, "search-index")
    write_index(word_positions(read_line_table(spark, tables_dir, TABLE)), target, (tables_dir,))
    return spark.read.parquet(target).select("word", "path", "positions")


# ------------------------------------------------------------ reference SQL

TEXT_SEARCH_INDEX_SQL = r"""
WITH once AS (SELECT DISTINCT path, byte_offset, line FROM text_lines),
found AS (SELECT path, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS f FROM once),
each AS (SELECT path, byte_offset, unnest(f) AS word, generate_subscripts(f, 1) AS i FROM found),
numbered AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY byte_offset, i) AS position FROM each)
SELECT word, path, list(position ORDER BY position) AS positions FROM numbered GROUP BY word, path
"""
