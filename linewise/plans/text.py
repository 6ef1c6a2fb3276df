"""Word frequencies over text lines.

A token is a maximal run of characters other than space, tab, LF, CR and
form feed; tokens compare exactly (case, punctuation and Unicode form kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions.text import tokens
from linewise.operators.aggregates import count_by_key, sum_by_key
from linewise.operators.ordering import sort_by_key
from linewise.operators.parsing import tokenize, words
from linewise.session import checkpointed, fresh_folder
from linewise.sources.lines import read_directory, read_line_table, write_tsv

TABLE = "text_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, TABLE)


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, n`` over any DataFrame of lines."""
    return count_by_key(words(lines.select(line), line), "word")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each token occurs across all lines: ``word, n``."""
    return count_words(_lines(spark, tables_dir))


def sorted_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies in ascending UTF-8 byte order of word."""
    return sort_by_key(word_count(spark, tables_dir), "word")


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token within each source file: ``path, word, n``."""
    lines = _lines(spark, tables_dir).select("path", "line")
    return count_by_key(words(lines, keep=["path"]), ["path", "word"])


def merge_counts(partial: DataFrame) -> DataFrame:
    """Add up partial ``word, n`` rows (from any grouping of inputs) per word."""
    return sum_by_key(partial, "word", "n", name="n")


def merged_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file counts merged into one total per word: ``word, n``."""
    return merge_counts(word_count_per_file(spark, tables_dir).select("word", "n"))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence: ``path, byte_offset, token_index, word``."""
    lines = _lines(spark, tables_dir).select("path", "byte_offset", "line")
    return tokenize(lines, keep=["path", "byte_offset"])


def approx_distinct_words(spark: SparkSession, tables_dir: str, relative_sd: float = 0.0125) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, about 1.2% standard error; 5% is about four of them)."""
    return words(_lines(spark, tables_dir).select("line")).agg(F.approx_count_distinct("word", rsd=relative_sd).cast("long").alias("distinct_words"))


def word_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token, the number of source files holding it and its total occurrences: ``word, files, n``.

    Counted per (file, word) first, so a word repeated within a file costs one
    row per task before the shuffle.
    """
    per_file = word_count_per_file(spark, tables_dir)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("n"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens: ``word, n``, most frequent first, ties in byte order.

    Each task keeps only its best ``k`` rows before one bounded merge.
    """
    return word_count(spark, tables_dir).orderBy(F.desc("n"), F.asc("word")).limit(k)


def adjacent_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which token follows which within a line: ``word, next_word, n, lift``.

    ``lift`` says how many times more often the pair occurs than if tokens followed each
    other by chance.  Pairs are counted and written once; the joins read that table, so
    adaptive execution can split those of very frequent tokens.
    """
    found = _lines(spark, tables_dir).select(tokens("line").alias("_tokens")).select(F.explode(F.transform(
        "_tokens", lambda word, i: F.struct(word.alias("word"), F.get("_tokens", i + 1).alias("next_word")))).alias("_pair"))
    pairs = checkpointed(count_by_key(found.select("_pair.*").where("next_word is not null"), ["word", "next_word"]))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    first, second = sum_by_key(pairs, "word", "n", name="_first"), sum_by_key(pairs, "next_word", "n", name="_second")
    lift = F.col("n").cast("double") * F.lit(total) / (F.col("_first").cast("double") * F.col("_second"))
    return pairs.join(first, "word").join(second, "next_word").select("word", "next_word", "n", lift.alias("lift"))


def file_key_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tokens that most set each file apart from the others: ``path, rank, word, n, score``.

    The score is a token's count in the file times the logarithm of how rare files with
    it are, rounded to 6 decimals; ties are in byte order.
    """
    counts = checkpointed(word_count_per_file(spark, tables_dir))
    files = counts.select("path").distinct().count()
    holders = count_by_key(counts, "word").withColumnRenamed("n", "_files")
    score = F.round(F.col("n") * F.log(F.lit(float(files)) / F.col("_files")), 6)
    best = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    scored = counts.join(holders, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best))
    return scored.where(F.col("rank") <= k).select("path", "rank", "word", "n", "score")


def run_word_count(spark: SparkSession, input_dir: str, output_path: str, replace: bool = True) -> None:
    """Count the words of every text file under ``input_dir``; write ``word<TAB>n`` lines.

    With ``replace`` earlier output at ``output_path`` is replaced (but never
    a folder holding the input); without it the job fails and writes nothing
    when ``output_path`` exists.
    """
    counts = count_words(read_directory(spark, input_dir))
    write_tsv(counts, output_path, ["word", "n"], "overwrite" if replace else "errorifexists", [input_dir])


def run_sorted_word_count(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the sorted word count; part files in name order hold rows in order."""
    write_tsv(sorted_word_count(spark, tables_dir), output_path, ["word", "n"], "overwrite", [tables_dir])


def run_word_count_strict_write(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Word count that never replaces output: fails, writing nothing, if ``output_path`` exists."""
    write_tsv(word_count(spark, tables_dir), output_path, ["word", "n"], mode="errorifexists")


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>n`` text output back as ``word, n``."""
    parts = F.split(F.col("line"), "\t")
    return read_directory(spark, path).select(F.get(parts, 0).alias("word"), F.get(parts, 1).cast("long").alias("n"))


def word_count_strict_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count written to a new output folder that must not exist yet, read back from the files."""
    target = fresh_folder(spark, "word-count")
    run_word_count_strict_write(spark, tables_dir, target)
    return read_word_counts(spark, target)


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the line tables registered as views; the tests
# compare each query with them.  RE2 reads the escapes in the pattern.

WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

SORTED_WORD_COUNT_SQL = WORD_COUNT_SQL + "ORDER BY word\n"

WORD_COUNT_PER_FILE_SQL = r"""
SELECT path, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY path, word
"""

WORD_FILE_FREQUENCY_SQL = r"""
SELECT word, CAST(count(DISTINCT path) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS n
FROM (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

TOP_WORDS_SQL = "SELECT word, n FROM (" + WORD_COUNT_SQL + ") ORDER BY n DESC, word LIMIT 100\n"

LINE_TOKENS_SQL = r"""
SELECT path, byte_offset, CAST(unnest(range(len(toks))) AS INTEGER) AS token_index, unnest(toks) AS word
FROM (SELECT path, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM text_lines)
"""

ADJACENT_WORD_PAIRS_SQL = r"""
WITH lines AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM text_lines),
pairs AS (
  SELECT word, next_word, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT unnest(toks[:-2]) AS word, unnest(toks[2:]) AS next_word FROM lines WHERE len(toks) > 1) GROUP BY ALL)
SELECT word, next_word, n, CAST(n AS DOUBLE) * sum(n) OVER ()
       / (CAST(sum(n) OVER (PARTITION BY word) AS DOUBLE) * sum(n) OVER (PARTITION BY next_word)) AS lift
FROM pairs
"""

FILE_KEY_TERMS_SQL = "WITH counts AS (" + WORD_COUNT_PER_FILE_SQL + """),
scored AS (
  SELECT path, word, n, round(n * ln((SELECT count(DISTINCT path) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score
FROM scored QUALIFY rank <= 10
"""
