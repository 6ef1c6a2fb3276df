"""Streaming jobs: restart from a checkpoint, exactly-once output, watermarks."""

import collections

from linewise.streaming import jobs
from tests.helpers import line_rows, ts, weather_line

SCHEMA = "path string, byte_offset bigint, line string, received_at timestamp_ntz"


def _land(spark, landing, files, day):
    rows = [r + (ts(day),) for path, lines in files.items() for r in line_rows(lines, path)]
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)


def _run(query):
    query.awaitTermination()
    query.stop()


def test_word_count_resumes_without_double_counting(spark, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    _land(spark, landing, {"a.txt": ["x y", "y"]}, 1)
    _run(jobs.start_word_count(spark, landing, out, ck, files_per_batch=1))
    _run(jobs.start_word_count(spark, landing, out, ck, files_per_batch=1))
    _land(spark, landing, {"b.txt": ["x\tz", ""]}, 2)
    _land(spark, landing, {"c.txt": ["y y"]}, 3)
    _run(jobs.start_word_count(spark, landing, out, ck, files_per_batch=1))
    got = {(r.word, r.n) for r in jobs.word_count_result(spark, out).collect()}
    assert got == {("x", 2), ("y", 4), ("z", 1)}


def test_distinct_lines_emit_each_line_once(spark, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    _land(spark, landing, {"a.log": ["a", "b", "a", ""]}, 1)
    _run(jobs.start_distinct_lines(spark, landing, out, ck))
    _land(spark, landing, {"b.log": ["b", "c", "", "A"]}, 2)
    _run(jobs.start_distinct_lines(spark, landing, out, ck))
    got = collections.Counter(r.line for r in jobs.distinct_lines_result(spark, out).collect())
    assert got == collections.Counter(["a", "b", "", "c", "A"])


def test_yearly_max_counts_late_files_and_quarantines(spark, tmp_path):
    landing, out, bad, ck = (str(tmp_path / n) for n in ("landing", "out", "bad", "ck"))
    _land(spark, landing, {"w1902.txt": [weather_line(1902, "+0050", "1"), "short"]}, 1)
    _run(jobs.start_yearly_max(spark, landing, out, bad, ck))
    _land(spark, landing, {"w1901.txt": [weather_line(1901, "+0100", "1"), weather_line(1902, "+0070", "0")]}, 2)
    _run(jobs.start_yearly_max(spark, landing, out, bad, ck))
    got = {(r.year, r.max_temperature) for r in jobs.yearly_max_result(spark, out).collect()}
    assert got == {("1901", 100), ("1902", 70)}
    assert [r.line for r in spark.read.parquet(bad).collect()] == ["short"]


def test_station_daily_max_finalises_after_the_watermark(spark, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    early = [weather_line(1901, "+0010", "1", stamp="01011200"), weather_line(1901, "+0030", "1", stamp="01011300"),
             weather_line(1901, "+0020", "1", stamp="01021200")]
    _land(spark, landing, {"s1901.txt": early}, 1)
    _run(jobs.start_station_daily_max(spark, landing, out, ck, delay="2 days"))
    _land(spark, landing, {"s1901b.txt": [weather_line(1901, "+0090", "1", stamp="03011200")]}, 2)
    _run(jobs.start_station_daily_max(spark, landing, out, ck, delay="2 days"))
    late = [weather_line(1901, "+0099", "1", stamp="01011800"), weather_line(1901, "+0001", "1", stamp="06011200")]
    _land(spark, landing, {"s1901c.txt": late}, 3)
    _run(jobs.start_station_daily_max(spark, landing, out, ck, delay="2 days"))
    got = {(str(r.day), r.max_temperature) for r in jobs.station_daily_max_result(spark, out).collect()}
    # The watermark had passed 1 January when its 18:00 reading arrived, so that reading is dropped.
    assert got == {("1901-01-01", 30), ("1901-01-02", 20), ("1901-03-01", 90)}


def test_factory_addresses_stream_emits_empty_address_after_the_watermark(spark, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    _land(spark, landing, {"f.txt": ["factoryname addressed", "Acme 1", "Bolt 2", "Cog 3"]}, 1)
    _land(spark, landing, {"a.txt": ["addressID addressname", "1 Oslo", "1 Rome"]}, 2)
    _run(jobs.start_factory_addresses(spark, landing, out, ck, wait="2 days"))
    # Address 3 lands far too late to match, and moves the watermark past every factory.
    _land(spark, landing, {"late.txt": ["3 Kiev", ""]}, 20)
    _run(jobs.start_factory_addresses(spark, landing, out, ck, wait="2 days"))
    _run(jobs.start_factory_addresses(spark, landing, out, ck, wait="2 days"))
    got = collections.Counter(tuple(r) for r in jobs.factory_addresses_result(spark, out).collect())
    assert got == collections.Counter({("1", "Acme", "Oslo"): 1, ("1", "Acme", "Rome"): 1,
                                       ("2", "Bolt", ""): 1, ("3", "Cog", ""): 1})
    # A factory that lands long after its address still gets it, and so does one with no arrival time.
    _land(spark, landing, {"f2.txt": ["Dye 1"]}, 28)
    rows = [("f3.txt", 0, "Elm 3", None)]
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)
    _run(jobs.start_factory_addresses(spark, landing, out, ck, wait="2 days"))
    more = collections.Counter(tuple(r) for r in jobs.factory_addresses_result(spark, out).collect()) - got
    assert more == collections.Counter({("1", "Dye", "Oslo"): 1, ("1", "Dye", "Rome"): 1, ("3", "Elm", "Kiev"): 1})


def test_observation_days_in_any_time_zone(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, {"s.txt": [weather_line(1985, "+0010", "1", stamp="01100100"), weather_line(1985, "+0030", "1", stamp="01102300")]}, 1)
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            _run(jobs.start_station_daily_max(spark, landing, f"{out}-{zone[:3]}", str(tmp_path / zone[:3])))
            rows = jobs.station_daily_max_open(spark, landing, f"{out}-{zone[:3]}").collect()
            assert [(str(r.day), r.max_temperature) for r in rows] == [("1985-01-10", 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)


def test_damaged_results_raise(spark, tmp_path):
    import pytest

    assert jobs.word_count_result(spark, str(tmp_path / "none")).count() == 0
    damaged = tmp_path / "out" / "batches" / "batch_id=0"
    damaged.mkdir(parents=True)
    (damaged / "part-0.parquet").write_text("not a Parquet file, for this test")
    with pytest.raises(Exception):
        jobs.word_count_result(spark, str(tmp_path / "out")).collect()


def test_results_merge_now_and_then(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MERGED_BATCHES", 2)
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    for day in range(1, 6):
        _land(spark, landing, {f"{day}.txt": ["x", f"y{day}"]}, day)
        _run(jobs.start_word_count(spark, landing, out, ck))
    assert {(r.word, r.n) for r in jobs.word_count_result(spark, out).collect()} == {("x", 5), *((f"y{day}", 1) for day in range(1, 6))}
