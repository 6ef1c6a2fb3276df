"""Jobs that write text output: layout, order across part files, quarantines, replacement."""

import os

from linewise.plans import kin, lines, plants, weather
from tests.helpers import ts, weather_line, write_table


def _read_in_name_order(folder):
    out = []
    for name in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


def test_factory_writers(spark, tmp_path):
    folder = str(tmp_path / "t")
    write_table(spark, folder, "plant_lines", {"f.txt": ["factoryname addressed", "Acme 1", "Bolt 2", "Zinc 1"],
                                               "a.txt": ["addressID addressname", "1 Oslo", "3 Rome"]})
    out = str(tmp_path / "fa")
    plants.run_factory_addresses(spark, folder, out)
    assert sorted(_read_in_name_order(out)) == ["1\tAcme\tOslo", "1\tZinc\tOslo", "2\tBolt\t"]
    report = str(tmp_path / "report")
    plants.run_factory_address_report(spark, folder, report)
    header = "factoryname\taddressname"
    assert _read_in_name_order(report) == [header, "Acme\tOslo", "Zinc\tOslo", header, "Bolt\t", header]


def test_grandparents_and_yearly_max_writers(spark, tmp_path):
    folder = str(tmp_path / "t")
    write_table(spark, folder, "kin_edges", {"k.txt": ["child parent", "a b", "b c", "lonely", ""]})
    out, bad = str(tmp_path / "gp"), str(tmp_path / "gp-bad")
    kin.run_grandparents(spark, folder, out, bad)
    assert _read_in_name_order(out) == ["a\tc"]
    assert sorted(line.split("\t")[2] for line in _read_in_name_order(bad)) == ["", "lonely"]
    write_table(spark, folder, "weather_lines", {"w.txt": [weather_line(1901, "+0010", "1"), "short"]},
                received={"w.txt": ts(1)})
    out, bad = str(tmp_path / "ym"), str(tmp_path / "ym-bad")
    weather.run_yearly_max_temperature(spark, folder, out, bad)
    assert _read_in_name_order(out) == ["1901\t10"]
    assert [line.split("\t")[2] for line in _read_in_name_order(bad)] == ["short"]


def test_deduplicate_and_sorted_lines_writers(spark, tmp_path):
    source = tmp_path / "logs" / "node-1"
    source.mkdir(parents=True)
    (source / "a.log").write_text("x\nx \n\nX\n", encoding="utf-8")
    (tmp_path / "logs" / "b.log").write_text("x\nB\n", encoding="utf-8")
    out = str(tmp_path / "dedup")
    lines.run_deduplicate_lines(spark, str(tmp_path / "logs"), out)
    assert sorted(_read_in_name_order(out)) == ["", "B", "X", "x", "x "]
    folder = str(tmp_path / "t")
    write_table(spark, folder, "log_lines", {"a.log": ["b", "a", "", "B", "a"]}, received={})
    ordered = str(tmp_path / "sorted")
    lines.run_sorted_distinct_lines(spark, folder, ordered)
    assert _read_in_name_order(ordered) == ["", "B", "a", "b"]


def test_typed_readings_table(spark, tmp_path):
    folder = str(tmp_path / "t")
    write_table(spark, folder, "weather_lines", {"w.txt": [
        weather_line(1901, "+0010", "1"), weather_line(1902, "+9999", "9"), "short"]}, received={"w.txt": ts(1)})
    out = str(tmp_path / "typed")
    weather.run_typed_weather_readings(spark, folder, out)
    table = spark.read.parquet(out)
    assert sorted((r.year, r.temperature, r.quality) for r in table.collect()) == [("1901", 10, "1"), ("1902", 9999, "9")]
    assert table.schema == weather.typed_weather_readings(spark, folder).schema
