"""The jobs on small tables built here, including odd rows."""

import collections
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from linewise.plans import kin, lines, plants, text, weather
from tests.helpers import ts, weather_line, write_table


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def test_word_count_sample(spark, folder):
    write_table(spark, folder, "text_lines",
                {"a.txt": ["oak elm ", " oak", "", "fir\toak  elm"], "b.txt": ["Oak", "elm."]}, received={})
    got = {(r.word, r.n) for r in text.word_count(spark, folder).collect()}
    assert got == {("oak", 3), ("elm", 2), ("fir", 1), ("Oak", 1), ("elm.", 1)}
    assert {(r.word, r.n) for r in text.merged_word_counts(spark, folder).collect()} == got


def test_sorted_word_count_is_byte_order(spark, folder):
    write_table(spark, folder, "text_lines", {"a.txt": ["a B 9 10 é Z"]}, received={})
    assert [r.word for r in text.sorted_word_count(spark, folder).collect()] == ["10", "9", "B", "Z", "a", "é"]


def test_deduplicate_sample_and_exactness(spark, folder):
    one = [f"door {n % 7} open" for n in range(20)]
    write_table(spark, folder, "log_lines", {"north.txt": one, "south.txt": one[::-1], "odd.txt": ["x", "x ", "", "X", "x"]},
                received={})
    got = [r.line for r in lines.deduplicate_lines(spark, folder).collect()]
    assert len(got) == 7 + 4 and len(set(got)) == len(got)
    ordered = [r.line for r in lines.sorted_distinct_lines(spark, folder).collect()]
    assert ordered[0] == "" and ordered == sorted(got, key=lambda s: s.encode())
    numbered = lines.numbered_distinct_lines(spark, folder).orderBy("position").collect()
    assert [r.position for r in numbered] == list(range(1, 12))
    assert [r.line for r in numbered] == ordered


GRAND_EDGES = [
    "child parent", "Tom Lucy", "Tom Jack", "Jone Lucy", "Jone Jack", "Lucy Mary", "Lucy Ben",
    "Jack Alice", "Jack Jesse", "Terry Alice", "Terry Jesse", "Philip Terry", "Philip Alma",
    "Mark Terry", "Mark Alma",
]


def test_grandparents_sample(spark, folder):
    write_table(spark, folder, "kin_edges", {"t.txt": GRAND_EDGES})
    got = collections.Counter((r.grandchild, r.grandparent) for r in kin.grandparents(spark, folder).collect())
    expected = collections.Counter(
        [(c, g) for c in ("Tom", "Jone") for g in ("Mary", "Ben", "Alice", "Jesse")]
        + [(c, g) for c in ("Philip", "Mark") for g in ("Alice", "Jesse")]
    )
    assert got == expected


def test_two_hop_keeps_repeats_cycles_and_loops(spark, folder):
    write_table(spark, folder, "kin_edges", {"t.txt": ["a b", "a c", "b d", "c d", "s s", "x y", "y x", "Ann-Marie Bob"]})
    got = collections.Counter((r.grandchild, r.grandparent) for r in kin.grandparents(spark, folder).collect())
    assert got == collections.Counter({("a", "d"): 2, ("s", "s"): 1, ("x", "x"): 1, ("y", "y"): 1})
    pairs = {(r.grandchild, r.grandparent): r.paths for r in kin.grandparent_pair_counts(spark, folder).collect()}
    assert pairs[("a", "d")] == 2
    counts = {r.grandparent: (r.paths, r.grandchildren) for r in kin.grandchild_counts(spark, folder).collect()}
    assert counts["d"] == (2, 1)


def _brute_ancestors(edges):
    parents = collections.defaultdict(set)
    for c, p in edges:
        parents[c].add(p)
    out = {}
    for person in list(parents):
        frontier, seen, depth = {person}, {}, 0
        while frontier:
            depth += 1
            nxt = set()
            for x in frontier:
                for p in parents.get(x, ()):
                    if p not in seen:
                        seen[p] = depth
                        nxt.add(p)
            frontier = nxt
        for a, d in seen.items():
            out[(person, a)] = d
    return out


def test_all_ancestors_matches_breadth_first_search(spark, folder):
    edges = ["a b", "b c", "c a", "d b", "e e", "f g", "f h", "g i", "h i", "i j", "a b"]
    write_table(spark, folder, "kin_edges", {"t.txt": edges})
    got = {(r.person, r.ancestor): r.depth for r in kin.all_ancestors(spark, folder).collect()}
    assert got == _brute_ancestors([tuple(e.split(" ")) for e in edges])
    assert got[("a", "a")] == 3 and got[("e", "e")] == 1 and got[("f", "j")] == 3


def test_all_ancestors_on_generated_tree(spark, data_root):
    import duckdb

    folder = os.path.join(data_root, "sf0.001")
    edges = duckdb.sql(
        f"SELECT string_split(rtrim(line, ' '), ' ') AS f FROM '{folder}/kin_edges.parquet'"
    ).fetchall()
    pairs = [(f[0], f[1]) for (f,) in edges if len(f) >= 2]
    got = {(r.person, r.ancestor): r.depth for r in kin.all_ancestors(spark, folder).collect()}
    assert got == _brute_ancestors(pairs)


def test_factory_addresses_and_report(spark, folder):
    write_table(spark, folder, "plant_lines", {
        "f.txt": ["factoryname addressed", "Mill 20", "North Yard 7", "Ash and Sons 7", "Kiln 5"],
        "a.txt": ["addressID addressname", "7 Harbour Road", "20 Hill", "31 Quay"]})
    got = sorted(tuple(r) for r in plants.factory_addresses(spark, folder).collect())
    assert got == [("20", "Mill", "Hill"), ("5", "Kiln", ""), ("7", "Ash and Sons", "Harbour Road"), ("7", "North Yard", "Harbour Road")]
    report = [tuple(r) for r in plants.factory_address_report(spark, folder).collect()]
    header = "factoryname\taddressname"
    assert report == [
        ("20", True, header), ("20", False, "Mill\tHill"), ("31", True, header), ("5", True, header), ("5", False, "Kiln\t"),
        ("7", True, header), ("7", False, "Ash and Sons\tHarbour Road"), ("7", False, "North Yard\tHarbour Road")]


def test_lookup_rules(spark, folder):
    write_table(spark, folder, "plant_lines", {"f.txt": [
        "Acme 12", "12 Oslo", "3M Corp 1", "Lone 9", "Acme 1", "1 Rome", "1 Oslo", "Acme 1 ", "", "Acme 1",
        "factoryname addressed",
    ]})
    got = collections.Counter(tuple(r) for r in plants.factory_addresses(spark, folder).collect())
    assert got == collections.Counter({("12", "Acme", "Oslo"): 1, ("1", "3M Corp", "Oslo"): 1, ("9", "Lone", ""): 1,
                                       ("1", "Acme", "Oslo"): 2})
    pairs = collections.Counter(tuple(r) for r in plants.factory_address_pairs(spark, folder).collect())
    assert pairs[("1", "Acme", "Rome")] == 2 and pairs[("1", "Acme", "Oslo")] == 2
    assert [tuple(r) for r in plants.factories_without_address(spark, folder).collect()] == [("9", "Lone")]
    conflicts = [(r.id, r.names, r.n_names) for r in plants.conflicting_address_ids(spark, folder).collect()]
    assert conflicts == [("1", ["Oslo", "Rome"], 2)]
    cogroup = {r.id: (r.factory_names, r.address_names) for r in plants.plant_id_cogroup(spark, folder).collect()}
    assert cogroup["1"] == (["3M Corp", "Acme", "Acme"], ["Oslo", "Rome"])
    assert cogroup["9"] == (["Lone"], [])
    per = {r.id: r.factories for r in plants.factories_per_address(spark, folder).collect()}
    assert per == {"12": 1, "1": 3}


def test_yearly_maximum_rules(spark, folder):
    lines_ = [
        weather_line(1901, "+0317", "1"), weather_line(1901, "-0078", "0"), weather_line(1901, "+9999", "9"),
        weather_line(1901, "+0400", "2"), weather_line(1902, "+0244", "5"), weather_line(1902, "+0100", "4"),
        weather_line(1902, "+0000", "9"), weather_line(1903, "-0050", "1"), weather_line(1903, "-0011", "1"),
        weather_line(1904, "-9999", "1"), weather_line(1905, "+9999", "1"), "short line",
    ]
    write_table(spark, folder, "weather_lines", {"w.txt": lines_}, received={"w.txt": ts(1)})
    got = {r.year: r.max_temperature for r in weather.yearly_max_temperature(spark, folder).collect()}
    assert got == {"1901": 317, "1902": 244, "1903": -11, "1904": -9999}
    with pytest.raises((CapturedException, PySparkException)):
        weather.yearly_max_temperature_strict(spark, folder).collect()
    summary = {(r.year, r.quality): (r.n, r.missing, r.used) for r in weather.yearly_reading_summary(spark, folder).collect()}
    assert summary[(None, None)] == (1, 0, 0)
    assert summary[("1905", "1")] == (1, 1, 0)


def test_late_weather_files(spark, folder):
    files = {
        "w/1903.txt": [weather_line(1903, "+0010", "1")],
        "w/1901.txt": [weather_line(1901, "+0010", "1"), weather_line(1905, "+0010", "1")],
        "w/1902.txt": [weather_line(1902, "+0010", "1")],
        "w/same.txt": [weather_line(1900, "+0010", "1")],
        "w/none.txt": [weather_line(1800, "+0010", "1")],
        "w/bad.txt": ["short"],
    }
    received = {"w/1903.txt": ts(1), "w/1901.txt": ts(2), "w/1902.txt": ts(3), "w/same.txt": ts(1),
                "w/none.txt": None, "w/bad.txt": ts(5)}
    write_table(spark, folder, "weather_lines", files, received=received)
    got = {r.path: (r.file_year, r.max_year_before) for r in weather.late_weather_files(spark, folder).collect()}
    assert got == {"w/1901.txt": ("1901", "1903"), "w/1902.txt": ("1902", "1903")}


def test_grandparents_with_a_hub_holding_a_third_of_edges(spark, folder, monkeypatch):
    from linewise.operators.joins import hot_keys

    hub_children = [f"c{i} Hub" for i in range(400)]
    others = [f"p{i} q{i % 37}" for i in range(800)]
    lines_ = hub_children + ["Hub Gp1", "Hub Gp2", "Hub Gp1"] + others + [f"q{i} r{i % 5}" for i in range(37)]
    write_table(spark, folder, "kin_edges", {"t.txt": lines_})
    edges = [tuple(line.split(" ")) for line in lines_]
    assert hot_keys(kin._edges(spark, folder), "parent", task_rows=100) == {"Hub": 4}
    monkeypatch.setattr("linewise.plans.kin.hot_keys", lambda df, key: hot_keys(df, key, task_rows=100))
    got = collections.Counter((r.grandchild, r.grandparent) for r in kin.grandparents(spark, folder).collect())
    expected = collections.Counter((a, d) for a, b in edges for c, d in edges if b == c)
    assert got == expected and got[("c7", "Gp1")] == 2
    pairs = {(r.grandchild, r.grandparent): r.paths for r in kin.grandparent_pair_counts(spark, folder).collect()}
    assert pairs == dict(expected)
    great = collections.Counter(tuple(r) for r in kin.great_grandparents(spark, folder).collect())
    assert great == collections.Counter((a, f) for a, b in edges for c, d in edges if b == c for e, f in edges if d == e)


def test_word_count_job_on_text_folders(spark, tmp_path):
    corpus = tmp_path / "corpus" / "nested"
    corpus.mkdir(parents=True)
    (corpus / "a.txt").write_text("reed moss \nreed fern\n\nreed\x0breed\n", encoding="utf-8")
    (tmp_path / "corpus" / "b.txt").write_text("fern", encoding="utf-8")
    out = str(tmp_path / "out")
    text.run_word_count(spark, str(tmp_path / "corpus"), out)
    got = {(r.word, r.n) for r in text.read_word_counts(spark, out).collect()}
    assert got == {("reed", 2), ("moss", 1), ("fern", 2), ("reed\x0breed", 1)}
    text.run_word_count(spark, str(tmp_path / "corpus"), out)
    assert {(r.word, r.n) for r in text.read_word_counts(spark, out).collect()} == got
    with pytest.raises(ValueError):
        text.run_word_count(spark, str(tmp_path / "corpus"), str(tmp_path / "corpus"))
    assert (corpus / "a.txt").exists()


def test_strict_write_never_replaces(spark, folder, tmp_path):
    write_table(spark, folder, "text_lines", {"a.txt": ["b a", "a"]}, received={})
    out = str(tmp_path / "strict")
    text.run_word_count_strict_write(spark, folder, out)
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        text.run_word_count_strict_write(spark, folder, out)
    assert sorted(os.listdir(out)) == before
    assert {(r.word, r.n) for r in text.read_word_counts(spark, out).collect()} == {("a", 2), ("b", 1)}


def test_round_trip_keeps_carriage_returns(spark, folder):
    write_table(spark, folder, "log_lines", {"a.log": ["x\ry", "z\r", "", "w"]}, received={})
    assert sorted(r.line for r in lines.lines_round_trip(spark, folder).collect()) == ["", "w", "x\ry", "z\r"]
