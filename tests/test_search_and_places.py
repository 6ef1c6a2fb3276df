"""The search index, nearest places and related couples on small rows built here."""

import math
import random

import pytest

from linewise.operators.places import nearest_places
from linewise.plans import kin, search
from tests.helpers import line_rows, write_table


def test_phrases_are_found_from_the_index(spark, tmp_path):
    texts = {"a.txt": ["the cat sat", "", "on the", "cat sat the cat"], "b.txt": ["sat\tthe  cat"], "empty.txt": ["", " "]}
    rows = [row for path, lines in texts.items() for row in line_rows(lines, path)]
    lines = spark.createDataFrame(rows + rows[:2], "path string, byte_offset bigint, line string")
    target = str(tmp_path / "index")
    # spans of a few bytes, so that every file has several
    search.write_index(search.word_positions(lines, span_bytes=8), target)
    index = spark.read.parquet(target)
    find = lambda phrase: sorted(map(tuple, search.find_phrase(index, phrase).collect()))
    assert find("the cat") == [("a.txt", 1), ("a.txt", 5), ("a.txt", 8), ("b.txt", 2)]
    assert find("sat on the cat sat the") == [("a.txt", 3)]
    assert find("sat") == [("a.txt", 3), ("a.txt", 7), ("b.txt", 1)]
    assert find("cat dog") == [] and find("cat cat") == []
    with pytest.raises(ValueError):
        search.find_phrase(index, " ")
    plan = search.find_phrase(index, "cat")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan


def test_nearest_places_match_comparing_all(spark):
    rng = random.Random(5)
    clusters = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(6)] + [(89.99, 10), (-0.01, 179.99), (0.01, -179.99), (99.999, 0)]

    def place():
        latitude, longitude = rng.choice(clusters)
        spread = rng.choice([0, 0.05, 1, 20])
        return round(latitude + rng.uniform(-spread, spread), 3), round(longitude + rng.uniform(-spread, spread), 3)

    places = [(f"d{rng.randrange(4)}", f"p{i}", *place(), float(i)) for i in range(300)] + [("one", "far", 0.0, 0.0, 1.0)]
    seekers = [(f"d{rng.randrange(5)}", f"s{i}", *place()) for i in range(300)] + [("one", "opposite", 0.0, 180.0)]

    def distance(a, b):
        (p, s), (q, t) = ((math.radians(x) for x in place) for place in (a, b))
        return round(2 * 6371 * math.asin(min(1, math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((s - t) / 2) ** 2))))

    expected = {}
    for day, name, *at in seekers:
        near = [(distance(at, other), source, value) for group, source, *other, value in places if group == day]
        if near:
            km, source, value = min(near)
            expected[day, name] = (source, km, value)
    found = nearest_places(
        spark.createDataFrame(seekers, "day string, name string, latitude double, longitude double"),
        spark.createDataFrame(places, "day string, name string, latitude double, longitude double, mean double"), "day", "name", "mean")
    assert {(r.day, r.name): (r.source, r.distance_km, r.value) for r in found.collect()} == expected


def test_places_are_dealt_only_to_compared_cubes(spark, monkeypatch):
    from linewise.operators import places

    tables, deal = [], places._dealt
    monkeypatch.setattr(places, "_dealt", lambda *args: tables.append(deal(*args)) or tables[-1])
    known = [("d1", f"p{i}", i / 10, 0.0, float(i)) for i in range(200)] + [("d2", "q", 1.0, 1.0, 1.0)]
    known = spark.createDataFrame(known, "day string, name string, latitude double, longitude double, mean double")
    seekers = spark.createDataFrame([("d1", "s", 5.001, 0.0), ("d3", "t", 0.0, 0.0)], "day string, name string, latitude double, longitude double")
    assert [tuple(r) for r in nearest_places(seekers, known, "day", "name", "mean").collect()] == [("d1", "s", "p50", 0, 50.0)]
    assert tables[0].count() == 200


def test_seekers_search_only_cubes_within_reach(spark, monkeypatch):
    from linewise.operators import places

    tables, search = [], places._searched
    monkeypatch.setattr(places, "_searched", lambda *args: tables.append(search(*args)) or tables[-1])
    at = [(i * 7.3 % 180 - 90, i * 31.7 % 360 - 180) for i in range(200)]
    known = spark.createDataFrame([("d", f"p{i}", *p, float(i)) for i, p in enumerate(at)], "day string, name string, latitude double, longitude double, mean double")
    seekers = spark.createDataFrame([("d", f"s{i}", *p) for i, p in enumerate(at)], "day string, name string, latitude double, longitude double")
    assert {(r.name[1:], r.source[1:], r.distance_km) for r in nearest_places(seekers, known, "day", "name", "mean").collect()} == {(str(i), str(i), 0) for i in range(200)}
    assert tables[0].groupBy("name").count().agg({"count": "max"}).first()[0] <= 8


def test_nearest_places_with_missing_and_repeated_rows(spark):
    known = spark.createDataFrame(
        [("d", "b", 10.0, 10.0, 1.0), ("d", "b", 10.0, 10.0, 1.0), ("d", "a", 10.0, 10.004, 2.0), ("d", "c", None, None, 3.0), (None, "e", 10.0, 10.0, 4.0)],
        "day string, name string, latitude double, longitude double, mean double")
    seekers = spark.createDataFrame(
        [("d", "s", 10.0, 10.0), ("d", "s", 10.0, 10.0), (None, "t", 10.0, 10.0), ("d", None, 10.0, 10.0), ("d", "u", None, None)],
        "day string, name string, latitude double, longitude double")
    found = nearest_places(seekers, known, "day", "name", "mean").collect()
    # less than half a kilometre apart, so the smaller name wins; places without a position are near each other alone
    assert {(r.day, r.name, r.source, r.distance_km, r.value) for r in found} == {("d", "s", "a", 0, 2.0), ("d", None, "a", 0, 2.0), ("d", "u", "c", 0, 3.0)}
    assert len(found) == 3


def test_related_couples(spark, tmp_path):
    lines = [
        "c1 x", "c1 y", "x g", "y g", "c1 x",  # siblings
        "c2 g", "c2 x",  # someone and their own parent
        "c3 x", "c3 z", "z far",  # not related
        "c4 u", "c4 v", "u v", "v u",  # each other's parents
    ]
    folder = write_table(spark, str(tmp_path), "kin_edges", {"t.txt": lines})
    assert {tuple(r) for r in kin.related_couples(spark, folder).collect()} == {("x", "y", "g", 1, 1), ("g", "x", "g", 0, 1), ("u", "v", "u", 0, 1)}
