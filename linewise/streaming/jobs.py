"""Streaming jobs over landing folders of line-table files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linewise.functions.parsing import weather_fields
from linewise.functions.text import tokens
from linewise.operators.parsing import plant_records

STREAM_LINE_SCHEMA = "path string, byte_offset bigint, line string, received_at timestamp_ntz"
LINE_SCHEMA = "path string, byte_offset bigint, line string"
WORDS_SCHEMA = "word string, n bigint"
YEARS_SCHEMA = "year string, max_temperature int"
RECORD_SCHEMA = "id string, name string, landed timestamp_ntz"
# Micro-batches whose results are merged into one.
MERGED_BATCHES = 20
EPOCH = "1970-01-01 00:00:00"
SECONDS_A_DAY = 86_400
# Days (about 200 years) added to observation days before they drive a watermark.
EVENT_TIME_SHIFT_DAYS = 73_050


def line_stream(spark: SparkSession, source_dir: str, schema: str = STREAM_LINE_SCHEMA, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the line-table files that land in ``source_dir``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_output(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What a stream has written to ``folder`` so far: no rows before its first batch, any other fault is raised."""
    nothing = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(folder).select(nothing.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing


def _partial_results(spark: SparkSession, output_dir: str, schema: str, upto: int | None = None) -> DataFrame:
    """The last merged result and those of the micro-batches after it (of batches up to ``upto``)."""
    schema = f"{schema}, batch_id bigint"
    merged, single = (read_output(spark, f"{output_dir}/{name}", schema) for name in ("merged", "batches"))
    if upto is not None:
        merged, single = merged.where(F.col("batch_id") < upto), single.where(F.col("batch_id") <= upto)
    last = merged.agg(F.max("batch_id")).first()[0]
    last = F.lit(-1 if last is None else last)
    return merged.where(F.col("batch_id") == last).unionByName(single.where(F.col("batch_id") > last)).drop("batch_id")


def _write_partial(batch: DataFrame, batch_id: int, output_dir: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write a micro-batch's own result, and now and then all results so far as one.

    A replayed batch writes the same folders again, so output is exactly once, and
    reading it takes one merged result and a few single ones.
    """
    batch.write.mode("overwrite").parquet(f"{output_dir}/batches/batch_id={batch_id}")
    if (batch_id + 1) % MERGED_BATCHES == 0:
        merge(_partial_results(batch.sparkSession, output_dir, schema, batch_id)).write.mode("overwrite").parquet(f"{output_dir}/merged/batch_id={batch_id}")


def _add_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _highest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("year").agg(F.max("max_temperature").alias("max_temperature"))


# ------------------------------------------------------------------ words


def start_word_count(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Running ``word, n``: each micro-batch counts its own words, and the counts add up."""
    words = line_stream(spark, source_dir, files_per_batch=files_per_batch).select(F.explode(tokens("line")).alias("word"))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        _write_partial(counts, batch_id, output_dir, WORDS_SCHEMA, _add_counts)

    return _start(words.writeStream.foreachBatch(write), checkpoint_dir, available_now)


def word_count_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current ``word, n``."""
    return _add_counts(_partial_results(spark, output_dir, WORDS_SCHEMA))


# ------------------------------------------------------------------ lines


def start_distinct_lines(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append each line value the first time it is seen; seen lines live in the state store."""
    lines = line_stream(spark, source_dir, files_per_batch=files_per_batch).select("line").dropDuplicates(["line"])
    writer = lines.writeStream.outputMode("append").format("parquet").option("path", output_dir)
    return _start(writer, checkpoint_dir, available_now)


def distinct_lines_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Lines emitted so far (read through the sink's commit log)."""
    return read_output(spark, output_dir, "line string")


# ---------------------------------------------------------------- weather


def start_yearly_max(
    spark: SparkSession, source_dir: str, output_dir: str, quarantine_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Running yearly maxima with malformed lines quarantined.

    Each micro-batch writes its own per-year maxima and its malformed lines; no reading is dropped for arriving late, because maxima merge in any
    order.
    """
    w = weather_fields("line")
    parsed = line_stream(spark, source_dir, files_per_batch=files_per_batch).select(
        "path", "byte_offset", "line", w.well_formed.alias("_ok"), w.valid.alias("_valid"),
        w.year.alias("year"), w.temperature.alias("temperature"), w.reason.alias("reason"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        maxima = batch.where("_valid").groupBy("year").agg(F.max("temperature").alias("max_temperature"))
        _write_partial(maxima, batch_id, output_dir, YEARS_SCHEMA, _highest)
        bad = batch.where(~F.col("_ok")).select("path", "byte_offset", "line", "reason")
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id:012d}")

    return _start(parsed.writeStream.foreachBatch(write), checkpoint_dir, available_now)


def yearly_max_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current ``year, max_temperature``."""
    return _highest(_partial_results(spark, output_dir, YEARS_SCHEMA))


def start_station_daily_max(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    delay: str = "365 days", files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Per station and observation day, the highest valid temperature, final once the watermark passes.

    The watermark trails the latest observation day by ``delay``; readings
    for a day the watermark has passed are dropped as late.  Finished days
    are appended through the exactly-once file sink.  ``station_daily_max_open`` has the
    days that are not finished yet.
    """
    # Watermarks run on zone-aware timestamps and start at the Unix epoch, so days from
    # before 1970 would all count as late.  Event time is therefore the day's number
    # moved forward, at midnight UTC, whatever the session's time zone.
    readings = _station_days(line_stream(spark, source_dir, files_per_batch=files_per_batch)).withColumn(
        "event_time", F.timestamp_seconds((F.unix_date("day") + EVENT_TIME_SHIFT_DAYS).cast("long") * SECONDS_A_DAY))
    daily = (
        readings.withWatermark("event_time", delay)
        .groupBy("station", "event_time")
        .agg(F.max("temperature").alias("max_temperature"))
        .select("station", F.date_from_unix_date((F.unix_seconds("event_time") / SECONDS_A_DAY).cast("int") - EVENT_TIME_SHIFT_DAYS).alias("day"), "max_temperature")
    )
    writer = daily.writeStream.outputMode("append").format("parquet").option("path", output_dir)
    return _start(writer, checkpoint_dir, available_now)


def _station_days(lines: DataFrame) -> DataFrame:
    """station, day and temperature of the valid readings among weather lines."""
    w = weather_fields("line")
    return lines.where(w.valid).select(w.station.alias("station"), w.observed_at.cast("date").alias("day"), w.temperature.alias("temperature")).where("day is not null")


def station_daily_max_open(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """The maxima so far of the days that the stream has not finished: ``station, day, max_temperature``.

    With the finished ones these are all days, for example when the source has ended and
    no later reading will move the watermark on.
    """
    finished = station_daily_max_result(spark, output_dir).select("station", "day")
    days = _station_days(spark.read.schema(STREAM_LINE_SCHEMA).parquet(source_dir)).groupBy("station", "day").agg(F.max("temperature").alias("max_temperature"))
    return days.join(finished, ["station", "day"], "left_anti").select("station", "day", "max_temperature")


def station_daily_max_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Finished ``station, day, max_temperature`` rows."""
    return read_output(spark, output_dir, "station string, day date, max_temperature int")


# ----------------------------------------------------------------- plants


def start_factory_addresses(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    wait: str = "2 days", files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Join factory records to address records as plant files land.

    A factory gets every address of its id that landed before it, however long ago, or up to
    ``wait`` after it.  Records are kept in tables under ``output_dir``, one folder for each
    micro-batch, and a micro-batch joins its new records with the stored ones, so state
    doesn't grow in memory and a replayed batch writes the same folders.  Lines
    whose arrival time is unknown count as landed with the latest ones of their batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("received_at")).first()[0]
        known = read_output(spark, f"{output_dir}/clock", "latest timestamp_ntz, batch_id bigint").where(F.col("batch_id") < batch_id)
        latest = max((t for t in (latest, known.agg(F.max("latest")).first()[0]) if t), default=None)
        landed = F.coalesce("received_at", F.lit(latest).cast("timestamp_ntz"), F.lit(EPOCH).cast("timestamp_ntz"))
        addresses, factories = plant_records(batch.select("line", landed.alias("landed")), keep_cols=["landed"])
        spark.createDataFrame([(latest,)], "latest timestamp_ntz").write.mode("overwrite").parquet(f"{output_dir}/clock/batch_id={batch_id}")
        for name, records in (("addresses", addresses), ("factories", factories)):
            records.write.mode("overwrite").parquet(f"{output_dir}/{name}/batch_id={batch_id}")
        stored = {name: read_output(spark, f"{output_dir}/{name}", f"{RECORD_SCHEMA}, batch_id bigint") for name in ("addresses", "factories")}
        new_factories, new_addresses = (stored[name].where(F.col("batch_id") == batch_id) for name in ("factories", "addresses"))
        pairs = _address_pairs(new_factories, stored["addresses"].where(F.col("batch_id") <= batch_id), wait).unionByName(
            _address_pairs(stored["factories"].where(F.col("batch_id") < batch_id), new_addresses, wait))
        pairs.write.mode("overwrite").parquet(f"{output_dir}/pairs/batch_id={batch_id}")

    lines = line_stream(spark, source_dir, files_per_batch=files_per_batch)
    return _start(lines.writeStream.foreachBatch(write), checkpoint_dir, available_now)


def _address_pairs(factories: DataFrame, addresses: DataFrame, wait: str) -> DataFrame:
    f, a = factories.alias("f"), addresses.alias("a")
    in_time = F.col("a.landed") <= F.col("f.landed") + F.expr(f"INTERVAL {wait}")
    return f.join(a, (F.col("f.id") == F.col("a.id")) & in_time).select("f.id", F.col("f.name").alias("factoryname"), F.col("a.name").alias("addressname"))


def factory_addresses_result(spark: SparkSession, output_dir: str, wait: str = "2 days") -> DataFrame:
    """``id, factoryname, addressname`` so far; '' for factories that no address can reach any more."""
    pairs = read_output(spark, f"{output_dir}/pairs", "id string, factoryname string, addressname string")
    factories, addresses = (read_output(spark, f"{output_dir}/{name}", RECORD_SCHEMA) for name in ("factories", "addresses"))
    latest = read_output(spark, f"{output_dir}/clock", "latest timestamp_ntz").agg(F.max("latest")).first()[0]
    limit = F.expr(f"INTERVAL {wait}")
    first = addresses.groupBy("id").agg(F.min("landed").alias("first"))
    alone = factories.join(first, "id", "left").where(F.col("first").isNull() | (F.col("first") > F.col("landed") + limit))
    closed = alone.where(F.col("landed") + limit < F.lit(latest).cast("timestamp_ntz"))
    return pairs.unionByName(closed.select("id", F.col("name").alias("factoryname"), F.lit("").alias("addressname")))
