"""Stored results kept current as new files arrive.

Each run takes a batch of whole files (all rows of each path), skips files
that an earlier run already processed, folds the rest into the stored
result and records the files, all in one commit (see ``sources.store``).
Rerunning a processed batch changes nothing; a stopped run changes nothing.

``backfill`` drives a store over a whole line table in arrival order: each
file arrives with the earliest ``received_at`` of its rows (files without
one come last), files are grouped into ranges of arrival time, and each
range is one run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.parsing import weather_fields
from linewise.operators.ordering import in_ranges
from linewise.plans.text import count_words
from linewise.session import checkpointed, fresh_folder
from linewise.sources.lines import read_line_table
from linewise.sources.store import Commit, commit_parts, latest_commit, read_part

FILES_SCHEMA = "path string"
WORDS_SCHEMA = "word string, n bigint"
YEARS_SCHEMA = "year string, max_temperature int"
LINES_SCHEMA = "line string"
QUARANTINE_SCHEMA = "path string, byte_offset bigint, line string, reason string"


def _state(spark: SparkSession, root: str, batch: DataFrame) -> tuple[Commit | None, DataFrame, DataFrame]:
    """The latest commit, rows of files no run has processed, and those files."""
    commit = latest_commit(spark, root)
    fresh = batch.join(read_part(spark, root, commit, "files", FILES_SCHEMA), "path", "left_anti")
    return commit, fresh, fresh.select("path").distinct()


def upsert_word_counts(spark: SparkSession, batch: DataFrame, root: str) -> Commit | None:
    """Add the token counts of the batch's unprocessed files to the stored ``word, n``."""
    commit, fresh, new_files = _state(spark, root, batch.select("path", "line"))
    if new_files.isEmpty():
        return commit
    stored = read_part(spark, root, commit, "table", WORDS_SCHEMA)
    merged = stored.unionByName(count_words(fresh)).groupBy("word").agg(F.sum("n").alias("n"))
    return commit_parts(spark, root, commit, {"table": merged}, {"files": new_files})


def upsert_yearly_max(spark: SparkSession, batch: DataFrame, root: str) -> Commit | None:
    """Fold the yearly maxima of the batch's unprocessed files into the stored ``year, max_temperature``.

    Malformed lines of those files are appended to the store's quarantine.
    """
    commit, fresh, new_files = _state(spark, root, batch.select("path", "byte_offset", "line"))
    if new_files.isEmpty():
        return commit
    w = weather_fields("line")
    maxima = fresh.where(w.valid).groupBy(w.year.alias("year")).agg(F.max(w.temperature).alias("max_temperature"))
    stored = read_part(spark, root, commit, "table", YEARS_SCHEMA)
    merged = stored.unionByName(maxima).groupBy("year").agg(F.max("max_temperature").alias("max_temperature"))
    quarantine = fresh.where(~w.well_formed).select("path", "byte_offset", "line", w.reason.alias("reason"))
    return commit_parts(spark, root, commit, {"table": merged}, {"files": new_files, "quarantine": quarantine})


def append_distinct_lines(spark: SparkSession, batch: DataFrame, root: str) -> Commit | None:
    """Append to the stored ``line`` set the batch's lines it does not hold yet."""
    commit, fresh, new_files = _state(spark, root, batch.select("path", "line"))
    if new_files.isEmpty():
        return commit
    stored = read_part(spark, root, commit, "lines", LINES_SCHEMA)
    additions = fresh.select("line").distinct().join(stored, "line", "left_anti")
    return commit_parts(spark, root, commit, added={"lines": additions, "files": new_files})


def stored_table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current stored (merged) result."""
    return read_part(spark, root, latest_commit(spark, root), "table", schema)


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """The appended distinct lines so far."""
    return read_part(spark, root, latest_commit(spark, root), "lines", LINES_SCHEMA)


def stored_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The malformed lines recorded so far, each once."""
    return read_part(spark, root, latest_commit(spark, root), "quarantine", QUARANTINE_SCHEMA)


def file_arrivals(lines: DataFrame, runs: int) -> DataFrame:
    """``path, batch``: each file's run number in arrival order.

    A file arrives with the earliest ``received_at`` of its rows; files whose
    rows carry none come last.  Files are split into about ``runs`` ranges of
    arrival time.  One row per file, written once to the checkpoint folder.
    """
    files = checkpointed(lines.groupBy("path").agg(F.min("received_at").alias("arrival")))
    dated = in_ranges(files.where(F.col("arrival").isNotNull()), "arrival", runs, "batch")
    return dated.select("path", "batch").union(files.where(F.col("arrival").isNull()).select("path", F.lit(runs).alias("batch")))


def split_by_run(lines: DataFrame, arrivals: DataFrame) -> str:
    """Write ``lines`` once, a folder ``batch=N`` for each run, so that a run reads its own files only."""
    folder = fresh_folder(lines.sparkSession, "arrivals")
    lines.join(arrivals, "path").write.partitionBy("batch").parquet(folder)
    return folder


def backfill(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    job: Callable[[SparkSession, DataFrame, str], Commit | None],
    runs: int = 4,
) -> list[DataFrame]:
    """Run ``job`` once per arrival batch of whole files, in arrival order; returns those batches' rows in order."""
    arrivals = file_arrivals(lines, runs)
    folder = split_by_run(lines, arrivals)
    batches = [row[0] for row in arrivals.select("batch").distinct().orderBy("batch").collect()]
    parts = [spark.read.schema(lines.schema).parquet(f"{folder}/batch={batch}") for batch in batches]
    for part in parts:
        job(spark, part, root)
    return parts


def word_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts kept by merging file batches into a store, then a repeated batch; ``word, n``."""
    lines = read_line_table(spark, tables_dir, "text_lines")
    root = fresh_folder(spark, "word-count-store")
    for part in backfill(spark, lines, root, upsert_word_counts)[:1]:
        upsert_word_counts(spark, part, root)
    return stored_table(spark, root, WORDS_SCHEMA)


def yearly_max_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly maxima kept by merging file batches into a store: ``year, max_temperature``."""
    lines = read_line_table(spark, tables_dir, "weather_lines")
    root = fresh_folder(spark, "yearly-max-store")
    for part in backfill(spark, lines, root, upsert_yearly_max)[:1]:
        upsert_yearly_max(spark, part, root)
    return stored_table(spark, root, YEARS_SCHEMA)


def distinct_lines_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines kept by appending each batch's new lines to a store: ``line``."""
    lines = read_line_table(spark, tables_dir, "log_lines")
    root = fresh_folder(spark, "distinct-lines-store")
    backfill(spark, lines, root, append_distinct_lines)
    return stored_lines(spark, root)
