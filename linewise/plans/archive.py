"""A typed archive of weather readings, one folder per year, loaded file by file as they arrive.

The archive is a store (see ``sources.store``) whose versions list, for every year, the run that wrote
it last.  A run reads only the years its lines belong to, adds the lines they lack, and writes
those years anew; other years stay where they are.  Nothing counts until the new list is
published, so a stopped run changes nothing, and a line is known by its place in its file, so
loading a file again changes nothing either.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.parsing import OBSERVED_AT_RANGE, weather_fields
from linewise.plans.incremental import backfill
from linewise.session import checkpointed, fresh_folder
from linewise.sources.lines import read_line_table
from linewise.sources.store import Commit, commit_parts, latest_commit, read_part, read_values

READINGS_SCHEMA = "path string, byte_offset bigint, station string, observed_at string, temperature int, quality string, year string"
QUARANTINE_SCHEMA = "path string, byte_offset bigint, line string, reason string"


def load_readings(spark: SparkSession, batch: DataFrame, root: str) -> Commit | None:
    """Add the well-formed lines of ``batch`` (path, byte_offset, line) to the archive; others go to its quarantine."""
    w = weather_fields("line")
    start, end = OBSERVED_AT_RANGE
    # both kinds of line in one pass over the batch; only malformed ones keep their text
    parsed = checkpointed(batch.select(
        "path", "byte_offset", w.station.alias("station"), F.substring("line", start + 1, end - start).alias("observed_at"),
        w.temperature.alias("temperature"), w.quality.alias("quality"), w.year.alias("year"),
        w.well_formed.alias("_well_formed"), F.when(~w.well_formed, F.col("line")).alias("line")).dropDuplicates(["path", "byte_offset", "_well_formed"]))
    readings = parsed.where("_well_formed").select("path", "byte_offset", "station", "observed_at", "temperature", "quality", "year")
    malformed = parsed.where("not _well_formed").select("path", "byte_offset", "line", w.reason.alias("reason"))
    commit = latest_commit(spark, root)
    # years are texts of four characters, so they are few
    stored = read_values(spark, root, commit, "readings", READINGS_SCHEMA, "year", _years(readings))
    fresh = checkpointed(readings.join(stored, ["path", "byte_offset"], "left_anti"))
    malformed = checkpointed(malformed.join(read_part(spark, root, commit, "quarantine", QUARANTINE_SCHEMA), ["path", "byte_offset"], "left_anti"))
    changed = _years(fresh)
    if not changed and malformed.isEmpty():
        return commit
    whole = stored.where(F.col("year").isin(changed)).unionByName(fresh)
    return commit_parts(spark, root, commit, added={"quarantine": malformed}, by_value={"readings": (whole, "year", changed)})


def _years(readings: DataFrame) -> list[str]:
    return [row[0] for row in readings.select("year").distinct().collect()]


def archived_readings(spark: SparkSession, root: str, years: Collection[str] | None = None) -> DataFrame:
    """The readings in the archive, all or only those of some years, whose files alone are read."""
    return read_values(spark, root, latest_commit(spark, root), "readings", READINGS_SCHEMA, "year", years)


def archive_report(readings: DataFrame) -> DataFrame:
    """What each year holds: ``year, n_readings, n_stations, first_observed, last_observed``."""
    stations = readings.groupBy("year", "station").agg(F.count(F.lit(1)).alias("n"), F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
    return stations.groupBy("year").agg(
        F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_stations"), F.min("first").alias("first_observed"), F.max("last").alias("last_observed"))


def weather_archive_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all weather files in the order they arrived, the first batch twice, and report what each year holds."""
    lines = read_line_table(spark, tables_dir, "weather_lines")
    root = fresh_folder(spark, "weather-archive")
    for part in backfill(spark, lines, root, load_readings)[:1]:
        load_readings(spark, part, root)
    return archive_report(archived_readings(spark, root))
