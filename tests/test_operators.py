"""Operators: numbering invariants, skew handling, estimates, writers and plan shape."""

import collections
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from linewise.operators.joins import hot_keys, lookup_join, salted_join
from linewise.operators.ordering import dense_number, number_rows, repeat_rows
from linewise.catalog import JOBS
from linewise.plans import lines, text, weather
from linewise.sources.lines import read_directory, replace_output, write_lines, write_tsv


def test_ranges_stay_even_behind_a_long_common_prefix(spark):
    from linewise.operators.ordering import in_ranges

    rows = spark.range(40_000).select(F.concat(F.lit("p" * 100), F.col("id").cast("string")).alias("line")).repartition(5)
    ranged = in_ranges(rows, "line", 8)
    sizes = [r[0] for r in ranged.groupBy("_bucket").agg(F.count("*")).select("count(1)").collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 40_000 / 8
    bounds = ranged.groupBy("_bucket").agg(F.min("line").alias("low"), F.max("line").alias("high")).orderBy("_bucket").collect()
    assert all(one.high < other.low for one, other in zip(bounds, bounds[1:]))


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_number_rows_with_a_hot_value(spark, partitions):
    rng = random.Random(partitions)
    values = [100] * 400 + [rng.randint(-1000, 1000) for _ in range(600)] + [-2147483648, 2147483647]
    df = spark.createDataFrame([(v,) for v in values], "value int").repartition(partitions)
    got = sorted((r.position, r.value) for r in number_rows(df, "value", buckets=5, cell_rows=7).collect())
    assert [p for p, _ in got] == list(range(1, len(values) + 1))
    assert [v for _, v in got] == sorted(values)


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "value int")
    assert number_rows(df, "value").collect() == []


def test_dense_number_strings(spark):
    words = ["b", "a", "", "a", "Z", "é", "b", "zz", "10", "9"] * 3
    df = spark.createDataFrame([(w,) for w in words], "line string").repartition(3)
    got = [(r.position, r.line) for r in dense_number(df, "line", buckets=4).collect()]
    expected = sorted(set(words), key=lambda s: s.encode())
    assert sorted(got) == list(enumerate(expected, start=1))


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame([(k, i) for i in range(300) for k in (["hub"] if i % 3 else ["x", "y"])] + [(None, 1)], "k string, i int")
    right = spark.createDataFrame([("hub", "p1"), ("hub", "p2"), ("x", "q"), ("z", "r"), (None, "s")], "k2 string, v string")
    hot = hot_keys(left, "k", task_rows=110)
    assert hot == {"hub": 2}
    for how in ("inner", "left"):
        salted = salted_join(left, right, "k", "k2", hot, how=how)
        assert salted.columns == ["k", "i", "k2", "v"]
        plain = collections.Counter(tuple(r) for r in left.join(right, left.k == right.k2, how).collect())
        assert collections.Counter(tuple(r) for r in salted.collect()) == plain


def test_lookup_join_with_hot_keys(spark):
    facts = spark.createDataFrame([("1", f"f{i}") for i in range(50)] + [("2", "g"), (None, "n"), ("9", "h")],
                                  "id string, factoryname string")
    dims = spark.createDataFrame([("1", "Oslo"), ("2", "Rome")], "id string, addressname string")
    got = collections.Counter(tuple(r) for r in lookup_join(facts, dims, "id", ["addressname"], "", hot={"1": 4}).collect())
    assert got[("1", "f3", "Oslo")] == 1 and got[("2", "g", "Rome")] == 1
    assert got[(None, "n", "")] == 1 and got[("9", "h", "")] == 1 and sum(got.values()) == 53


def test_estimates_within_tolerance(spark, sf001):
    exact_words = text.word_count(spark, sf001).count()
    estimate = text.approx_distinct_words(spark, sf001).collect()[0].distinct_words
    assert abs(estimate - exact_words) <= 0.05 * exact_words
    exact_lines = lines.deduplicate_lines(spark, sf001).count()
    estimate = lines.approx_distinct_lines(spark, sf001).collect()[0].distinct_lines
    assert abs(estimate - exact_lines) <= 0.05 * exact_lines


def test_yearly_median_within_rank_error(spark, sf001):
    readings = collections.defaultdict(list)
    for r in weather.valid_weather_readings(spark, sf001).collect():
        readings[r.year].append(r.temperature)
    got = {r.year: r.median_temperature for r in weather.approx_yearly_median_temperature(spark, sf001).collect()}
    assert set(got) == set(readings)
    for year, med in got.items():
        vals, m = readings[year], len(readings[year])
        assert med in vals
        assert sum(v <= med for v in vals) >= 0.49 * m and sum(v < med for v in vals) <= 0.51 * m


def test_writers(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", None)], "w string, n int")
    target = str(tmp_path / "out")
    write_tsv(df, target, ["w", "n"])
    assert sorted(r.line for r in read_directory(spark, target).collect()) == ["a\t1", "b\t"]
    with pytest.raises(Exception):
        write_tsv(df, target, ["w", "n"])
    assert sorted(r.line for r in read_directory(spark, target).collect()) == ["a\t1", "b\t"]
    write_tsv(df.limit(1), target, ["w"], mode="overwrite")
    assert [r.line for r in read_directory(spark, target).collect()] == ["a"]


@pytest.mark.parametrize("form", ["{}", "file:{}", "file://{}/", "{}/./", "{}/../in put", "relative"])
@pytest.mark.parametrize("kind", ["text", "parquet"])
def test_output_never_replaces_input(spark, tmp_path, monkeypatch, form, kind):
    source = tmp_path / "in put"
    source.mkdir()
    (source / "a.txt").write_text("x")
    monkeypatch.chdir(tmp_path)
    # Spark's own working folder is fixed, so a relative path is given from there.
    own = os.path.relpath(source, spark.sparkContext._jvm.java.lang.System.getProperty("user.dir"))
    target = own if form == "relative" else form.format(source)
    lines = read_directory(spark, str(source)).checkpoint()
    with pytest.raises(ValueError):
        replace_output(lines, target, kind, [str(source)])
    with pytest.raises(ValueError):
        replace_output(lines, str(tmp_path), kind, [str(source)])
    assert (source / "a.txt").read_text() == "x" and os.listdir(tmp_path) == ["in put"]


def test_failed_job_keeps_earlier_output(spark, tmp_path):
    target = str(tmp_path / "out")
    write_lines(spark.createDataFrame([("old",)], "line string"), target)
    broken = spark.range(1).select(F.raise_error(F.lit("broken on purpose")).cast("string").alias("line"))
    with pytest.raises(Exception):
        write_lines(broken, target, mode="overwrite")
    assert [r.line for r in read_directory(spark, target).collect()] == ["old"]


def test_repeat_rows_in_small_steps(spark):
    rows = spark.createDataFrame([("a", 7), ("b", 0), ("c", 1), ("d", 6)], "k string, n long")
    got = collections.Counter(r.k for r in repeat_rows(rows, "n", cell_rows=3).collect())
    assert got == {"a": 7, "c": 1, "d": 6}


def test_sorted_output_files_keep_order(spark, sf001, tmp_path):
    target = str(tmp_path / "sorted")
    text.run_sorted_word_count(spark, sf001, target)
    parts = sorted(p for p in os.listdir(target) if p.startswith("part-"))
    written = []
    for p in parts:
        with open(os.path.join(target, p), encoding="utf-8") as fh:
            written.extend(line.rstrip("\n").split("\t")[0] for line in fh)
    assert written == sorted(written, key=lambda s: s.encode()) and len(written) == len(set(written))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PLAN_FREE_OF = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plans_stay_in_the_jvm(spark, data_root, name):
    if name.endswith("_strict"):
        pytest.skip("fails by design on tables with malformed lines")
    df = JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    for bad in PLAN_FREE_OF:
        assert bad not in plan


def test_scans_prune_columns(spark, sf001):
    plan = _plan(weather.yearly_max_temperature(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


def test_salting_spreads_identical_copies(spark):
    left = spark.createDataFrame([("hub", "same", i) for i in range(400)] + [("x", "other", 0)], "k string, v string, byte_offset int")
    right = spark.createDataFrame([("hub", "p")], "k2 string, w string")
    # Force a shuffle join and keep its partitions apart, as at scale.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = salted_join(left, right, "k", "k2", {"hub": 8})
        per_task = [n for n in joined.rdd.glom().map(len).collect() if n]
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(per_task) == 400 and max(per_task) < 200
