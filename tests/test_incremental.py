"""Stores kept current run by run: reruns, interrupted runs and quarantines."""

import collections

from pyspark.sql import functions as F

from linewise.plans import incremental
from linewise.plans.text import count_words
from linewise.sources.store import latest_commit
from tests.helpers import ts, weather_line, write_table


def _lines(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_word_count_upsert_reruns_and_stops(spark, tmp_path):
    folder = str(tmp_path / "tables")
    write_table(spark, folder, "text_lines", {
        "a.txt": ["x y", "y"], "b.txt": ["z x", ""], "c.txt": ["x\tx"],
    }, received={"a.txt": ts(1), "b.txt": ts(2), "c.txt": None})
    lines = _lines(spark, folder, "text_lines")
    root = str(tmp_path / "store")
    incremental.upsert_word_counts(spark, lines.where(F.col("path") == "a.txt"), root)
    first = latest_commit(spark, root)
    incremental.upsert_word_counts(spark, lines.where(F.col("path") == "a.txt"), root)
    assert latest_commit(spark, root) == first
    # An interrupted run: its data folder is written but never committed.
    spark.createDataFrame([("x", 1000)], incremental.WORDS_SCHEMA).write.parquet(f"{root}/data/interrupted/table")
    incremental.upsert_word_counts(spark, lines, root)
    got = {(r.word, r.n) for r in incremental.stored_table(spark, root, incremental.WORDS_SCHEMA).collect()}
    assert got == {(r.word, r.n) for r in count_words(lines).collect()} == {("x", 4), ("y", 2), ("z", 1)}


def test_backfill_in_arrival_order(spark, tmp_path):
    folder = str(tmp_path / "tables")
    files = {f"f{i}.txt": [f"l{i % 3}", "same", ""] for i in range(9)}
    received = {p: (ts(1 + i % 4) if i != 4 else None) for i, p in enumerate(sorted(files))}
    write_table(spark, folder, "log_lines", files, received=received)
    lines = _lines(spark, folder, "log_lines")
    root = str(tmp_path / "store")
    incremental.backfill(spark, lines, root, incremental.append_distinct_lines, runs=3)
    incremental.backfill(spark, lines, root, incremental.append_distinct_lines, runs=2)
    got = [r.line for r in incremental.stored_lines(spark, root).collect()]
    assert collections.Counter(got) == collections.Counter(["l0", "l1", "l2", "same", ""])


def test_yearly_max_upsert_quarantines_once(spark, tmp_path):
    folder = str(tmp_path / "tables")
    write_table(spark, folder, "weather_lines", {
        "w1.txt": [weather_line(1901, "+0100", "1"), "short"],
        "w2.txt": [weather_line(1901, "+0200", "2"), weather_line(1901, "+0150", "0"), weather_line(1902, "-0005", "1")],
    }, received={"w1.txt": ts(1), "w2.txt": ts(2)})
    lines = _lines(spark, folder, "weather_lines")
    root = str(tmp_path / "store")
    for _ in range(2):
        incremental.upsert_yearly_max(spark, lines.where(F.col("path") == "w1.txt"), root)
    incremental.upsert_yearly_max(spark, lines, root)
    got = {(r.year, r.max_temperature) for r in incremental.stored_table(spark, root, incremental.YEARS_SCHEMA).collect()}
    assert got == {("1901", 150), ("1902", -5)}
    assert [(r.line, r.reason) for r in incremental.stored_quarantine(spark, root).collect()] == [("short", "short")]


def test_backfill_keeps_files_whole_when_rows_disagree_on_arrival(spark, tmp_path):
    folder = str(tmp_path / "tables")
    rows = [("a.txt", 0, "x y", ts(3)), ("a.txt", 4, "x", None), ("a.txt", 6, "z", ts(1)),
            ("b.txt", 0, "y", ts(2)), ("c.txt", 0, "x x", None), ("c.txt", 4, "w", None)]
    spark.createDataFrame(rows, "path string, byte_offset bigint, line string, received_at timestamp_ntz") \
        .write.parquet(f"{folder}/text_lines.parquet")
    lines = _lines(spark, folder, "text_lines")
    arrivals = {r.path: r.batch for r in incremental.file_arrivals(lines, 3).collect()}
    assert arrivals["c.txt"] == max(arrivals.values()) and arrivals["a.txt"] <= arrivals["b.txt"]
    root = str(tmp_path / "store")
    incremental.backfill(spark, lines, root, incremental.upsert_word_counts, runs=3)
    got = {(r.word, r.n) for r in incremental.stored_table(spark, root, incremental.WORDS_SCHEMA).collect()}
    assert got == {("x", 4), ("y", 2), ("z", 1), ("w", 1)}


def test_stopped_and_racing_runs(spark, tmp_path):
    import pytest

    from linewise.sources.store import Commit, publish

    root = str(tmp_path / "store")
    batch = lambda path, line: spark.createDataFrame([(path, line)], "path string, line string")
    incremental.upsert_word_counts(spark, batch("a", "x"), root)
    # stopped while writing its data, and while writing its marker
    spark.createDataFrame([("x", 99)], incremental.WORDS_SCHEMA).write.parquet(f"{root}/data/stopped/table")
    (tmp_path / "store" / "_commits" / ".stopped").write_text("1\tstop")
    incremental.upsert_word_counts(spark, batch("b", "x y"), root)
    # two runs that both started from the last version
    last = latest_commit(spark, root)
    with pytest.raises(RuntimeError):
        publish(spark, root, Commit(last.version, last.pieces[:1]))
    assert latest_commit(spark, root) == last
    got = {(r.word, r.n) for r in incremental.stored_table(spark, root, incremental.WORDS_SCHEMA).collect()}
    assert got == {("x", 2), ("y", 1)}


def test_many_runs_leave_few_folders(spark, tmp_path, monkeypatch):
    from linewise.sources import store

    monkeypatch.setattr(store, "MERGED_PIECES", 3)
    root = str(tmp_path / "store")
    for run in range(20):
        incremental.append_distinct_lines(spark, spark.createDataFrame([(f"f{run}", f"l{run % 7}"), (f"f{run}", f"m{run}")], "path string, line string"), root)
    pieces = latest_commit(spark, root).pieces
    assert sorted(p.runs for p in pieces if p.part == "lines") == [1, 1, 9, 9]
    assert incremental.stored_lines(spark, root).count() == 27 == incremental.stored_lines(spark, root).distinct().count()


def test_weather_archive_keeps_other_years(spark, tmp_path):
    import pytest

    from linewise.plans import archive

    batch = lambda lines: spark.createDataFrame([(path, k, line) for path, own in lines.items() for k, line in enumerate(own)], "path string, byte_offset long, line string")
    root = str(tmp_path / "archive")
    report = lambda: {tuple(r) for r in archive.archive_report(archive.archived_readings(spark, root)).collect()}
    old = {"a": [weather_line(1901, "+0100", "1"), "short", weather_line(1902, "+9999", "9")], "b": [weather_line("1 /%", "-0001", "2")]}
    first = archive.load_readings(spark, batch(old).union(batch(old)), root)
    assert archive.load_readings(spark, batch(old), root) == first
    late = {"c": [weather_line(1902, "+0007", "1", "B" * 11, "12312359"), "worse"]}
    with pytest.raises(Exception):  # stops after it has begun to write
        archive.load_readings(spark, batch(late).withColumn("line", F.when(F.col("byte_offset") == 0, F.col("line")).otherwise(F.raise_error(F.lit("stop")))), root)
    assert report() == {("1901", 1, 1, "190101010000", "190101010000"), ("1902", 1, 1, "190201010000", "190201010000"), ("1 /%", 1, 1, "1 /%01010000", "1 /%01010000")}
    second = archive.load_readings(spark, batch(late), root)
    assert ("1902", 2, 2, "190201010000", "190212312359") in report() and len(report()) == 3
    moved = {p.value for p in second.of("readings")} - {p.value for p in second.of("readings") if p in first.pieces}
    assert moved == {"1902"}
    assert archive.archived_readings(spark, root, ["1902"]).count() == 2


def test_weather_archive_parses_a_batch_once(spark, tmp_path):
    from linewise.plans import archive

    # made-up rows: a place that holds both kinds of line, repeated rows, and a row without a line
    good, other = weather_line(1901, "+0100", "1"), weather_line(1902, "+0100", "1")
    rows = [("a", 0, good), ("a", 0, good), ("a", 0, "short"), ("a", 1, None), ("b", 0, "short"), ("b", 0, "short"), (None, 0, other)]
    parsed = spark.sparkContext.accumulator(0)

    def counted(row):
        parsed.add(1)
        return row

    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "path string, byte_offset long, line string")
    root = str(tmp_path / "archive")
    commit = archive.load_readings(spark, batch, root)
    assert parsed.value == len(rows)
    assert {(r.path, r.byte_offset, r.year) for r in archive.archived_readings(spark, root).collect()} == {("a", 0, "1901"), (None, 0, "1902")}
    bad = archive.read_part(spark, root, commit, "quarantine", archive.QUARANTINE_SCHEMA).collect()
    assert sorted(map(tuple, bad)) == [("a", 0, "short", "short"), ("a", 1, None, "bad_temperature"), ("b", 0, "short", "short")]
