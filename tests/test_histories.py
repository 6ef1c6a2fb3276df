"""Address histories, similar names and rolling maxima on small tables built here."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from linewise.operators.similar import one_edit_pairs
from linewise.plans import lines, plants, weather
from tests.helpers import ts, weather_line, write_table


def plant_tables(spark, folder, files, landed):
    write_table(spark, folder, "plant_lines", files)
    spark.createDataFrame([*landed.items()], "path string, received_at timestamp_ntz").write.parquet(f"{folder}/plant_files.parquet")
    return folder


def test_address_versions(spark, tmp_path):
    files = {"b": ["1 Oslo", "2 Rome", "1 Oslo "], "c": ["1 Bergen"], "a": ["1 Oslo", "Acme 1", "Acme 2", "Solo 3"], "unknown": ["2 Paris", "Early 2", "Early 1"], "z": ["1 Bergen", "Late 1"]}
    folder = plant_tables(spark, str(tmp_path), files, {"b": ts(1), "c": ts(2), "a": ts(2), "unknown": None})
    found = sorted(map(tuple, plants.address_history(spark, folder).collect()))
    assert found == [
        ("1", 1, "Bergen", None, ts(1), False), ("1", 2, "Oslo", ts(1), ts(2), False), ("1", 3, "Bergen", ts(2), None, True),
        ("2", 1, "Paris", None, ts(1), False), ("2", 2, "Rome", ts(1), None, True)]
    as_of = {(r.factoryname, r.id): r.addressname for r in plants.factory_address_as_of(spark, folder).collect()}
    assert as_of == {("Acme", "1"): "Bergen", ("Acme", "2"): "Rome", ("Solo", "3"): "", ("Early", "2"): "Paris", ("Early", "1"): "Bergen", ("Late", "1"): "Bergen"}


def edits(a, b):
    """The least number of inserted, deleted or replaced characters between two strings."""
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("seed, letters", [(1, "ab"), (2, "aé𝄞 "), (3, "abc")])
def test_names_one_edit_apart(spark, seed, letters):
    rng = random.Random(seed)
    names = sorted({"".join(rng.choice(letters) for _ in range(rng.randrange(1, 7))) for _ in range(120)}, key=str.encode)
    found = one_edit_pairs(spark.createDataFrame([(n,) for n in [*names, "", *names[:9]]], "name string"), "name").collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for k, a in enumerate(names) for b in names[k + 1:] if edits(a, b) == 1)


def test_cut_names_are_never_sent_whole_to_each_task(spark):
    names = spark.range(50).select(F.concat(F.lit("name "), F.col("id").cast("string")).alias("name"))
    plan = one_edit_pairs(names, "name")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rolling_maximum_at_its_edges(spark, tmp_path):
    stamps = {"190101010000": 300, "190101302359": 10, "190101310000": 20, "190101310001": 5, "190103010000": -70, "190103302359": -90, "190103310000": -80}
    rows = [weather_line(stamp[:4], f"{t:+05d}", "1", stamp=stamp[4:]) for stamp, t in stamps.items()]
    folder = write_table(spark, str(tmp_path), "weather_lines", {"w": [*rows, *rows[:2], "short"], "v": [weather_line(1901, "+0030", "1", "B" * 11, "01300000")]}, received={})
    found = {(r.observed_at, r.max_30_days) for r in weather.station_rolling_maximum(spark, folder).where("station like '0%'").collect()}
    when = lambda stamp: datetime.datetime.strptime(stamp, "%Y%m%d%H%M")
    assert found == {(when(s), max(t for o, t in stamps.items() if when(s) - datetime.timedelta(30) < when(o) <= when(s))) for s in stamps}


def test_yearly_anomalies_weigh_cells_by_area(spark, tmp_path):
    def placed(year, temperature, station, latitude, longitude):
        line = weather_line(year, f"{temperature:+05d}", "1", station * 11)
        return line[:28] + f"{latitude:+06d}{longitude:+07d}" + line[41:]

    # A and B share the cell north of the equator; C lies far north and once reported from further north still.
    rows = [placed(1901, 90, "A", 0, 0), placed(1902, 110, "A", 0, 0), placed(1901, 170, "B", 4999, 4999), placed(1902, 230, "B", 4999, 4999),
            placed(1901, -100, "C", 60000, -1), placed(1902, 100, "C", 70000, -1), placed(1902, 999, "D", 99999, 0), weather_line(1903, "+0100", "1")]
    folder = write_table(spark, str(tmp_path), "weather_lines", {"w": [*rows, "short"]}, received={})
    near, far = math.cos(math.radians(2.5)), math.cos(math.radians(62.5))
    warmer = round((20 * near + 100 * far) / (near + far), 6)
    assert sorted(map(tuple, weather.global_yearly_anomalies(spark, folder).collect())) == [("1901", 3, -warmer), ("1902", 3, warmer)]


def test_templates_keep_frequent_tokens(spark, tmp_path):
    logs = [f"door {k}\topen" for k in range(30)] + ["door 5 open "] * 12 + ["wall 5 open", "", "  ", "lone"] + ["9 9"] * 9
    folder = write_table(spark, str(tmp_path), "log_lines", {"l": logs}, received={})
    found = {tuple(r) for r in lines.log_line_templates(spark, folder).collect()}
    assert found == {("door 5 open", 13, "door 5\topen"), ("door <*> open", 29, "door 0\topen"), ("<*> 5 open", 1, "wall 5 open"), ("<*>", 1, "lone"), ("<*> <*>", 9, "9 9")}
