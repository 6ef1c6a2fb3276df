"""Fixed-width weather observations.

A line is well-formed when it has at least 93 characters and characters
[87, 92) are a sign and four ASCII digits.  Fields (zero-based): station
[4, 15), year [15, 19), observation time [15, 27), temperature [87, 92) in
tenths of a degree, quality [92, 93).  A reading is valid when the
temperature is not +9999 and the quality code is 0, 1, 4, 5 or 9.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions.parsing import MISSING_TEMPERATURE, POSITION_LAYOUT, fixed_width_fields, weather_fields
from linewise.operators.aggregates import max_by_key
from linewise.operators.parsing import parse_weather, quarantine_weather, strict_valid_readings, valid_readings
from linewise.operators.places import nearest_places
from linewise.operators.running import max_before
from linewise.session import checkpointed
from linewise.sources.lines import read_line_table, replace_output, write_tsv

TABLE = "weather_lines"
# Most rows of a table that is copied to every task.
BROADCAST_ROWS = 100_000
# Side of a grid cell, in thousandths of a degree.
CELL_SIZE = 5_000
# Latitudes from here on mark a missing position.
LATITUDE_END = 90_000
# More than the longitudes that seven characters can hold, from lowest to highest.
LONGITUDES = 2_000_000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, TABLE)


def typed_weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines as typed readings, invalid ones included."""
    return parse_weather(_lines(spark, tables_dir).select("path", "byte_offset", "line"))


def weather_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines with the reason (``short`` or ``bad_temperature``)."""
    return quarantine_weather(_lines(spark, tables_dir).select("path", "byte_offset", "line"))


def valid_weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings: ``path, byte_offset, year, temperature, quality``."""
    return valid_readings(_lines(spark, tables_dir).select("path", "byte_offset", "line"))


def yearly_maxima(readings: DataFrame) -> DataFrame:
    """``year, max_temperature`` over valid readings."""
    return max_by_key(readings, "year", "temperature", "max_temperature")


def yearly_maxima_of_lines(lines: DataFrame) -> DataFrame:
    """Highest valid temperature per year in any DataFrame of weather lines: ``year, max_temperature``."""
    return yearly_maxima(valid_readings(lines, keep=()))


def yearly_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest valid temperature per year: ``year, max_temperature``."""
    return yearly_maxima_of_lines(_lines(spark, tables_dir).select("line"))


def yearly_max_temperature_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly maximum that fails on any malformed line, whatever its quality code."""
    return yearly_maxima(strict_valid_readings(_lines(spark, tables_dir).select("line")))


def station_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest valid temperature per station: ``station, max_temperature``."""
    w = weather_fields("line")
    readings = _lines(spark, tables_dir).where(w.valid).select(
        w.station.alias("station"), w.temperature.alias("temperature")
    )
    return max_by_key(readings, "station", "temperature", "max_temperature")


def yearly_max_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings that hold their year's maximum: ``year, temperature, station, path, byte_offset``."""
    w = weather_fields("line")
    readings = _lines(spark, tables_dir).where(w.valid).select(
        w.year.alias("year"), w.temperature.alias("temperature"), w.station.alias("station"), "path", "byte_offset"
    )
    maxima = checkpointed(yearly_maxima(readings).withColumnRenamed("max_temperature", "temperature"))
    # One row per year: sent to every task unless odd year fields have made it long.
    small = maxima.count() <= BROADCAST_ROWS
    return readings.join(F.broadcast(maxima) if small else maxima, ["year", "temperature"], "left_semi")


def yearly_reading_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (year, quality) with missing and used counts; malformed lines in one extra row."""
    w = weather_fields("line")
    lines = _lines(spark, tables_dir).select("line")
    keyed = lines.select(
        F.when(w.well_formed, w.year).alias("year"),
        F.when(w.well_formed, w.quality).alias("quality"),
        F.when(w.well_formed & (w.temperature == MISSING_TEMPERATURE), 1).otherwise(0).alias("_missing"),
        F.when(w.valid, 1).otherwise(0).alias("_used"),
    )
    return keyed.groupBy("year", "quality").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_missing").cast("long").alias("missing"),
        F.sum("_used").cast("long").alias("used"),
    )


def approx_yearly_median_temperature(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median valid temperature per year (rank error <= 1 / accuracy)."""
    readings = valid_readings(_lines(spark, tables_dir).select("line"), keep=())
    return readings.groupBy("year").agg(
        F.percentile_approx("temperature", 0.5, accuracy).alias("median_temperature")
    )


def late_weather_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after files holding later years.

    Per file: when it landed and the smallest year among its well-formed
    lines.  A file is late when some file that landed strictly earlier has a
    larger year.  The running maximum over landing time is computed range by
    range (see ``operators.running``), never in a single task.
    """
    w = weather_fields("line")
    lines = _lines(spark, tables_dir).where(w.well_formed & F.col("received_at").isNotNull())
    # Text minima run as sort-based aggregates; collapsing lines to their
    # distinct (file, year) pairs with a hash aggregate first leaves only a
    # few rows per file to sort.
    file_years = lines.groupBy("path", w.year.alias("year")).agg(F.min("received_at").alias("received_at"))
    # One row per file: checkpointed once, so both branches below
    # read this small table instead of rescanning every line.
    files = file_years.groupBy("path").agg(
        F.min("received_at").alias("received_at"), F.min("year").alias("file_year")
    )
    files = checkpointed(files)
    before = max_before(files, "received_at", "file_year", "max_year_before")
    return (
        files.join(before, "received_at")
        .where(F.col("max_year_before") > F.col("file_year"))
        .select("path", "received_at", "file_year", "max_year_before")
    )


def _measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings by station, with the text of their time; -9999 counts as missing as well."""
    w = weather_fields("line")
    return _lines(spark, tables_dir).where(w.valid & (w.temperature != -MISSING_TEMPERATURE)).select(
        "path", "byte_offset", w.station.alias("station"), F.substring("line", 16, 12).alias("observed_at"), w.temperature.alias("temperature")
    )


def station_monthly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each station's monthly mean is from its long-term mean for that calendar month.

    ``station, year, month, n, mean_temperature, normal, anomaly``.  Re-delivered lines count
    once.  Readings are added up per month first, so a long-term mean is computed from one
    row per year.
    """
    readings = _measured(spark, tables_dir).distinct()
    months = readings.groupBy(
        "station", F.substring("observed_at", 1, 4).alias("year"), F.substring("observed_at", 5, 2).alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("_sum"))
    all_years = Window.partitionBy("station", "month")
    return months.select(
        "station", "year", "month", "n",
        (F.col("_sum") / F.col("n")).alias("mean_temperature"),
        (F.sum("_sum").over(all_years) / F.sum("n").over(all_years)).alias("normal"),
    ).withColumn("anomaly", F.col("mean_temperature") - F.col("normal"))


def global_yearly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How warm each year was over the whole network, in tenths of a degree: ``year, n_stations, anomaly``.

    A station's month is compared with its own long-term mean for that calendar month.
    Stations are averaged within cells of 5 by 5 degrees, and cells by their area, so regions
    with many stations don't dominate; a year is the mean of its months.  Lines without a
    position are left out, re-delivered lines count once, and a station that moved stays at
    its southernmost (then westernmost) place.  Readings are added up per station and month
    first; all later steps see one row for each of those.
    """
    w = weather_fields("line")
    position = fixed_width_fields("line", POSITION_LAYOUT)
    latitude, longitude = position.columns["latitude"], position.columns["longitude"]
    readings = _lines(spark, tables_dir).where(
        w.valid & (w.temperature != -MISSING_TEMPERATURE) & position.well_formed & (latitude < LATITUDE_END)
    ).select(
        "path", "byte_offset", w.station.alias("station"), w.year.alias("year"), F.substring("line", 20, 2).alias("month"),
        w.temperature.alias("temperature"),
        # One number, so that the smallest is found without sorting.
        (latitude.cast("long") * LONGITUDES + longitude + LONGITUDES // 2).alias("place"),
    ).distinct()
    months = readings.groupBy("station", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("total"), F.min("place").alias("place")
    )
    station, station_year, all_years = (Window.partitionBy("station", *more) for more in ([], ["year"], ["month"]))
    anomalies = months.withColumn("place", F.min("place").over(station)).select(
        "year", "month",
        F.floor(F.floor(F.col("place") / LONGITUDES) / CELL_SIZE).alias("row"),
        F.floor((F.pmod("place", F.lit(LONGITUDES)) - LONGITUDES // 2) / CELL_SIZE).alias("column"),
        (F.col("total") / F.col("n") - F.sum("total").over(all_years) / F.sum("n").over(all_years)).alias("anomaly"),
        # A station counts in the first of its months of a year.
        (F.col("month") == F.min("month").over(station_year)).cast("long").alias("n_stations"),
    )
    n_stations = F.sum("n_stations").alias("n_stations")
    cells = anomalies.groupBy("year", "month", "row", "column").agg(n_stations, F.avg("anomaly").alias("anomaly"))
    area = F.cos(F.radians((F.col("row") + 0.5) * (CELL_SIZE / 1000)))
    by_month = cells.groupBy("year", "month").agg(n_stations, (F.sum(F.col("anomaly") * area) / F.sum(area)).alias("anomaly"))
    return by_month.groupBy("year").agg(n_stations, F.round(F.avg("anomaly"), 6).alias("anomaly"))


def station_record_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every moment at which a station was warmer than ever before: ``station, observed_at, temperature, previous_record``.

    The days with a record are found from one maximum per station and day; only the
    readings of those few days are then put in order, day by day, so a station with very
    many readings doesn't make a task large.
    """
    readings = _measured(spark, tables_dir).select("station", F.substring("observed_at", 1, 8).alias("_day"), "observed_at", "temperature")
    days = readings.groupBy("station", "_day").agg(F.max("temperature").alias("_highest"))
    earlier_days = Window.partitionBy("station").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    record_days = days.withColumn("_record", F.max("_highest").over(earlier_days)).where(
        F.col("_record").isNull() | (F.col("_highest") > F.col("_record"))
    ).select("station", "_day", "_record")
    moments = readings.join(record_days, ["station", "_day"]).groupBy("station", "_day", "_record", "observed_at").agg(F.max("temperature").alias("temperature"))
    earlier_that_day = Window.partitionBy("station", "_day").orderBy("observed_at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        moments.withColumn("previous_record", F.greatest("_record", F.max("temperature").over(earlier_that_day)))
        .where(F.col("previous_record").isNull() | (F.col("temperature") > F.col("previous_record")))
        .select("station", "observed_at", "temperature", "previous_record")
    )


def rolling_maxima(moments: DataFrame, days: int) -> DataFrame:
    """``moments`` (station, observed_at, temperature; a row per moment) with ``highest`` of the ``days`` up to each.

    The time exactly ``days`` before is excluded.  A window is the own day up to the moment, whole days
    before it, and the rest of its first day.  Each is found among one station and day's
    moments, or its daily maxima, so a station with very many readings is spread over its days.
    """
    day, minute = F.unix_date(F.to_date("observed_at")), F.hour("observed_at") * 60 + F.minute("observed_at")
    own = moments.select("station", day.alias("_day"), minute.alias("_minute"), "observed_at", "temperature", F.lit(None).cast("int").alias("_old"))
    leaving = own.select("station", F.col("_day") + days, "_minute", F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("int"), "temperature")
    one_day = Window.partitionBy("station", "_day").orderBy("_minute")
    so_far = F.max("temperature").over(one_day.rangeBetween(Window.unboundedPreceding, 0))
    still_in = F.max("_old").over(one_day.rangeBetween(1, Window.unboundedFollowing))
    ends = own.union(leaving).withColumns({"_so_far": so_far, "_still_in": still_in}).where("observed_at is not null")
    daily = own.groupBy("station", "_day").agg(F.max("temperature").alias("_highest"))
    whole_days = F.max("_highest").over(Window.partitionBy("station").orderBy("_day").rangeBetween(1 - days, -1))
    between = daily.select("station", "_day", whole_days.alias("_between"))
    return ends.join(between, ["station", "_day"]).select("station", "observed_at", "temperature", F.greatest("_so_far", "_still_in", "_between").alias("highest"))


def station_rolling_maximum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest temperature of the last 30 days at every moment a station measured: ``station, observed_at, max_30_days``."""
    w = weather_fields("line")
    first = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    readings = _lines(spark, tables_dir).where(w.valid & (w.observed_at >= first)).select(
        w.station.alias("station"), w.observed_at.alias("observed_at"), w.temperature.alias("temperature"))
    # read three times, and much smaller than the lines
    moments = checkpointed(max_by_key(readings, ["station", "observed_at"], "temperature", "temperature"))
    return rolling_maxima(moments, 30).select("station", "observed_at", F.col("highest").alias("max_30_days"))


def missing_day_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a station has no usable reading, with the nearest other station's mean of that day.

    ``station, day, source_station, distance_km, mean_temperature``; the last three are null on
    days without any usable reading.  A station lies at its southernmost (then westernmost) place.
    """
    w = weather_fields("line")
    position = fixed_width_fields("line", POSITION_LAYOUT)
    readings = _lines(spark, tables_dir).where(w.well_formed & position.well_formed).select(
        "path", "byte_offset", w.station.alias("station"), F.substring("line", 16, 8).alias("day"),
        F.when(w.valid & (w.temperature != -MISSING_TEMPERATURE), w.temperature).alias("temperature"),
        (position.columns["latitude"].cast("long") * LONGITUDES + position.columns["longitude"] + LONGITUDES // 2).alias("place"),
    ).distinct()
    days = readings.groupBy("station", "day").agg((F.sum("temperature") / F.count("temperature")).alias("mean"), F.min("place").alias("place"))
    place = F.min("place").over(Window.partitionBy("station"))
    # read three times, and much smaller than the lines
    days = checkpointed(days.withColumn("place", place).select(
        "station", "day", "mean", (F.floor(F.col("place") / LONGITUDES) / 1000).alias("latitude"),
        ((F.pmod("place", F.lit(LONGITUDES)) - LONGITUDES // 2) / 1000).alias("longitude")))
    missing = days.where("mean is null")
    found = nearest_places(missing, days.where("mean is not null"), "day", "station", "mean")
    return missing.select("station", "day").join(found, ["station", "day"], "left").select(
        "station", "day", F.col("source").alias("source_station"), "distance_km", F.col("value").alias("mean_temperature"))


def run_typed_weather_readings(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the typed readings as a Parquet table, replacing earlier output.

    Each file is sorted by year and station, so row-group statistics let
    later readers skip the years and stations they do not need; column types
    (``year`` stays text) are kept exactly.
    """
    readings = typed_weather_readings(spark, tables_dir)
    replace_output(readings.sortWithinPartitions("year", "station"), output_path, "parquet", [tables_dir])


def run_yearly_max_temperature(
    spark: SparkSession, tables_dir: str, output_path: str, quarantine_path: str | None = None
) -> None:
    """Write ``year<TAB>max_temperature`` lines; malformed lines go to a quarantine."""
    if quarantine_path:
        write_tsv(weather_line_quarantine(spark, tables_dir), quarantine_path,
                  ["path", "byte_offset", "reason", "line"], "overwrite", [tables_dir])
    write_tsv(yearly_max_temperature(spark, tables_dir), output_path, ["year", "max_temperature"], "overwrite", [tables_dir])


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the line tables registered as views.

_READINGS_CTE = """
WITH parsed AS (
  SELECT path, byte_offset, line, received_at,
         length(line) >= 93 AS long_enough,
         length(line) >= 93 AND regexp_full_match(substr(line, 88, 5), '[+-][0-9]{4}') AS well_formed,
         substr(line, 5, 11) AS station, substr(line, 16, 4) AS year,
         substr(line, 16, 12) AS stamp, substr(line, 88, 5) AS raw_temperature,
         substr(line, 93, 1) AS quality
  FROM weather_lines),
readings AS (
  SELECT *, CAST(raw_temperature AS INTEGER) AS temperature FROM parsed WHERE well_formed),
valid AS (
  SELECT * FROM readings WHERE temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9'))
"""

TYPED_WEATHER_READINGS_SQL = _READINGS_CTE + """
SELECT path, byte_offset, station, year, temperature, quality,
       CASE WHEN regexp_full_match(stamp, '[0-9]{12}')
            THEN CAST(try_strptime(stamp, '%Y%m%d%H%M') AS TIMESTAMP) END AS observed_at
FROM readings
"""

WEATHER_LINE_QUARANTINE_SQL = _READINGS_CTE + """
SELECT path, byte_offset, line, CASE WHEN long_enough THEN 'bad_temperature' ELSE 'short' END AS reason
FROM parsed WHERE NOT well_formed
"""

VALID_WEATHER_READINGS_SQL = _READINGS_CTE + "SELECT path, byte_offset, year, temperature, quality FROM valid"

YEARLY_MAX_TEMPERATURE_SQL = _READINGS_CTE + "SELECT year, max(temperature) AS max_temperature FROM valid GROUP BY year"

STATION_MAX_TEMPERATURE_SQL = _READINGS_CTE + """
SELECT station, max(temperature) AS max_temperature FROM valid GROUP BY station
"""

YEARLY_MAX_RECORDS_SQL = _READINGS_CTE + """
SELECT v.year, v.temperature, v.station, v.path, v.byte_offset
FROM valid v JOIN (SELECT year, max(temperature) AS m FROM valid GROUP BY year) x
  ON v.year = x.year AND v.temperature = x.m
"""

YEARLY_READING_SUMMARY_SQL = _READINGS_CTE + """
SELECT year, quality, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(CASE WHEN temperature = 9999 THEN 1 ELSE 0 END) AS BIGINT) AS missing,
       CAST(sum(CASE WHEN temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9') THEN 1 ELSE 0 END) AS BIGINT) AS used
FROM readings GROUP BY year, quality
UNION ALL
SELECT NULL, NULL, CAST(count(*) AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
FROM parsed WHERE NOT well_formed HAVING count(*) > 0
"""

LATE_WEATHER_FILES_SQL = _READINGS_CTE + """
, files AS (
  SELECT path, min(received_at) AS received_at, min(year) AS file_year
  FROM readings WHERE received_at IS NOT NULL GROUP BY path),
points AS (
  SELECT received_at, max(file_year) AS m FROM files GROUP BY received_at),
before AS (
  SELECT received_at, max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b
  FROM points)
SELECT f.path, f.received_at, f.file_year, b.b AS max_year_before
FROM files f JOIN before b ON f.received_at = b.received_at
WHERE b.b > f.file_year
"""

STATION_MONTHLY_ANOMALIES_SQL = _READINGS_CTE + """
, once AS (SELECT DISTINCT path, byte_offset, station, stamp, temperature FROM valid WHERE temperature <> -9999),
months AS (
  SELECT station, substr(stamp, 1, 4) AS year, substr(stamp, 5, 2) AS month, CAST(count(*) AS BIGINT) AS n, sum(temperature) AS total
  FROM once GROUP BY ALL),
means AS (
  SELECT station, year, month, n, total / n AS mean_temperature,
         sum(total) OVER (PARTITION BY station, month) / sum(n) OVER (PARTITION BY station, month) AS normal
  FROM months)
SELECT *, mean_temperature - normal AS anomaly FROM means
"""

GLOBAL_YEARLY_ANOMALIES_SQL = _READINGS_CTE + """
, once AS (
  SELECT DISTINCT path, byte_offset, station, year, substr(stamp, 5, 2) AS month, temperature,
         CAST(substr(line, 29, 6) AS INTEGER) AS lat, CAST(substr(line, 35, 7) AS INTEGER) AS lon
  FROM valid
  WHERE temperature <> -9999 AND regexp_full_match(substr(line, 29, 13), '[+-][0-9]{5}[+-][0-9]{6}')
    AND substr(line, 29, 6) NOT LIKE '+9%'),
places AS (
  SELECT station, lat, lon FROM once QUALIFY row_number() OVER (PARTITION BY station ORDER BY lat, lon) = 1),
normals AS (SELECT station, month, avg(temperature) AS normal FROM once GROUP BY ALL),
means AS (SELECT station, year, month, avg(temperature) AS mean FROM once GROUP BY ALL),
cells AS (
  SELECT year, month, floor(lat / 5000.0) * 5 + 2.5 AS middle, floor(lon / 5000.0) AS strip, avg(mean - normal) AS anomaly
  FROM means JOIN normals USING (station, month) JOIN places USING (station) GROUP BY ALL),
by_month AS (
  SELECT year, month, sum(anomaly * cos(radians(middle))) / sum(cos(radians(middle))) AS anomaly FROM cells GROUP BY ALL),
stations AS (SELECT year, count(DISTINCT station) AS n_stations FROM once GROUP BY year)
SELECT year, any_value(n_stations) AS n_stations, round(avg(anomaly), 6) AS anomaly
FROM by_month JOIN stations USING (year) GROUP BY year
"""

STATION_RECORD_HIGHS_SQL = _READINGS_CTE + """
, moments AS (
  SELECT station, stamp AS observed_at, max(temperature) AS temperature FROM valid WHERE temperature <> -9999 GROUP BY ALL),
compared AS (
  SELECT *, max(temperature) OVER (PARTITION BY station ORDER BY observed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
  FROM moments)
SELECT * FROM compared WHERE previous_record IS NULL OR temperature > previous_record
"""

STATION_ROLLING_MAXIMUM_SQL = _READINGS_CTE + """
, moments AS (
  SELECT station, try_strptime(stamp, '%Y%m%d%H%M')::TIMESTAMP AS observed_at, max(temperature) AS temperature
  FROM valid WHERE regexp_full_match(stamp, '[0-9]{12}') AND substr(stamp, 1, 4) <> '0000' AND try_strptime(stamp, '%Y%m%d%H%M') IS NOT NULL
  GROUP BY ALL)
SELECT station, observed_at, max(temperature) OVER (
  PARTITION BY station ORDER BY observed_at RANGE BETWEEN INTERVAL 43199 MINUTE PRECEDING AND CURRENT ROW) AS max_30_days
FROM moments
"""

ARCHIVE_REPORT_SQL = _READINGS_CTE + """
, once AS (SELECT DISTINCT path, byte_offset, station, year, stamp FROM readings)
SELECT year, count(*) AS n_readings, count(DISTINCT station) AS n_stations, min(stamp) AS first_observed, max(stamp) AS last_observed
FROM once GROUP BY year
"""

MISSING_DAY_TEMPERATURES_SQL = """
WITH used AS (
  SELECT DISTINCT path, byte_offset, substr(line, 5, 11) AS station, substr(line, 16, 8) AS day, CAST(substr(line, 88, 5) AS INTEGER) AS temperature,
         substr(line, 93, 1) AS quality, CAST(substr(line, 29, 6) AS INTEGER) AS lat, CAST(substr(line, 35, 7) AS INTEGER) AS lon
  FROM weather_lines
  WHERE length(line) >= 93 AND regexp_full_match(substr(line, 88, 5), '[+-][0-9]{4}') AND regexp_full_match(substr(line, 29, 13), '[+-][0-9]{5}[+-][0-9]{6}')),
places AS (
  SELECT station, radians(lat / 1000) AS lat, radians(lon / 1000) AS lon FROM used QUALIFY row_number() OVER (PARTITION BY station ORDER BY used.lat, used.lon) = 1),
days AS (
  SELECT station, day, avg(temperature) FILTER (abs(temperature) <> 9999 AND quality IN ('0', '1', '4', '5', '9')) AS mean FROM used GROUP BY ALL),
located AS (SELECT * FROM days JOIN places USING (station)),
pairs AS (
  SELECT a.station, a.day, b.station AS source_station, b.mean AS mean_temperature,
         CASE WHEN b.day IS NOT NULL THEN CAST(round(2 * 6371 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))))) AS INTEGER) END AS distance_km
  FROM located a LEFT JOIN located b ON a.day = b.day AND b.mean IS NOT NULL WHERE a.mean IS NULL)
SELECT station, day, source_station, distance_km, mean_temperature FROM pairs
QUALIFY row_number() OVER (PARTITION BY station, day ORDER BY distance_km, source_station) = 1
"""
