"""Line parsers: tokens, integers, edges, plant records and weather records."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from linewise.operators.parsing import (
    parse_edges,
    parse_integers,
    parse_weather,
    quarantine_edges,
    quarantine_integers,
    quarantine_weather,
    route_plant_records,
    strict_integers,
    strict_valid_readings,
    tokenize,
)
from tests.helpers import weather_line


def test_tokens_break_on_five_separators_only(lines_df):
    df = lines_df(["A a\ta,", "a\x0bb c\xa0d", "", "   ", "x\fy\rz", " lead trail  "])
    got = [(r.byte_offset, r.token_index, r.word) for r in tokenize(df, keep=["byte_offset"]).collect()]
    words = [w for _, _, w in got]
    assert words == ["A", "a", "a,", "a\x0bb", "c\xa0d", "x", "y", "z", "lead", "trail"]
    assert [i for _, i, _ in got] == [0, 1, 2, 0, 1, 0, 1, 2, 0, 1]


def test_integer_lines(lines_df):
    good = ["+9", "010", "-0", "2147483647", "-2147483648", "100"]
    bad = ["", " 12", "12 ", "1.5", "2147483648", "-2147483649", "1e3", "1,000", "0x1F", "--1", "+-1", "١٢", "\t7"]
    df = lines_df(good + bad)
    assert [r.value for r in parse_integers(df).collect()] == [9, 10, 0, 2147483647, -2147483648, 100]
    assert [r.line for r in quarantine_integers(df).collect()] == bad


@pytest.mark.parametrize("line", ["", " 12", "1.5", "2147483648"])
def test_strict_integers_fail_on_malformed(lines_df, line):
    with pytest.raises((CapturedException, PySparkException)):
        strict_integers(lines_df(["1", line, "2"])).collect()


def test_edges_follow_split_rules(lines_df):
    df = lines_df(["a b c", "a  b", "a b ", "a", "a ", "", "child parent", " x y", "a\tb c"])
    got = [(r.child, r.parent) for r in parse_edges(df).collect()]
    assert got == [("a", "b"), ("a", ""), ("a", "b"), ("child", "parent"), ("", "x"), ("a\tb", "c")]
    assert [r.line for r in quarantine_edges(df).collect()] == ["a", "a ", ""]


def test_plant_routes(lines_df):
    df = lines_df([
        "factoryname addressed",
        "12 Oaks Mill 4",
        "Acme 12",
        "12 Oslo",
        "3M Corp 1",
        "Acme 1 ",
        "",
        "addressID addressname",
        "12 ",
        "Acme  4",
        "7 Rome  ",
        " 4",
        "No id here",
        "42",
    ])
    got = [(r.route, r.id, r.name) for r in route_plant_records(df, keep=()).collect()]
    assert sorted(got) == sorted([
        ("address", "12", "Oaks Mill 4"),
        ("factory", "4", "12 Oaks Mill"),
        ("factory", "12", "Acme"),
        ("address", "12", "Oslo"),
        ("factory", "1", "3M Corp"),
        ("factory", "4", "Acme "),
        ("address", "7", "Rome"),
    ])


def test_weather_parsing_and_reasons(lines_df):
    lines = [
        weather_line(1901, "+0317", "1"),
        weather_line(1901, "+9999", "9"),
        weather_line(1901, "+0x12", "2"),
        weather_line(1901, " 0012", "1"),
        weather_line(1902, "-9999", "1", stamp="02301200"),
        weather_line(1902, "+0100", "4")[:92],
        "",
        weather_line(1903, "+0050", "A") + "ADD extra section",
    ]
    df = lines_df(lines)
    typed = parse_weather(df).collect()
    assert [(r.year, r.temperature, r.quality) for r in typed] == [
        ("1901", 317, "1"), ("1901", 9999, "9"), ("1902", -9999, "1"), ("1903", 50, "A")
    ]
    assert typed[0].station == "0123456789A"
    assert str(typed[0].observed_at) == "1901-01-01 00:00:00"
    assert typed[2].observed_at is None  # 30 February
    reasons = [(r.byte_offset, r.reason) for r in quarantine_weather(df).collect()]
    assert [r for _, r in reasons] == ["bad_temperature", "bad_temperature", "short", "short"]


def test_strict_readings_fail_even_with_rejected_quality(lines_df):
    df = lines_df([weather_line(1901, "+0317", "1"), weather_line(1901, "+0x12", "2")])
    with pytest.raises((CapturedException, PySparkException)):
        strict_valid_readings(df).collect()
    with pytest.raises((CapturedException, PySparkException)):
        strict_valid_readings(df).count()


def test_generic_layouts(lines_df):
    from pyspark.sql import functions as F

    from linewise.operators.parsing import (
        drop_lines_with_markers,
        parse_delimited,
        parse_fixed_width,
        parse_keyed_names,
        route_records,
    )

    df = lines_df(["a,b,c", "a,,b,,", "a", "x,y"])
    assert [tuple(r) for r in parse_delimited(df, "line", ["p", "q"], sep=",", on_error="drop").collect()] == [
        ("a", "b"), ("a", ""), ("x", "y")]
    with pytest.raises((CapturedException, PySparkException)):
        parse_delimited(df, "line", ["p", "q"], sep=",").collect()
    fixed = lines_df(["ab+012", "cd-007x", "ef 012", "gh"])
    got = [tuple(r) for r in parse_fixed_width(fixed, "line", [("k", 0, 2, "string"), ("v", 2, 4, "int")], on_error="drop").collect()]
    assert got == [("ab", 12), ("cd", -7)]
    keyed = lines_df(["12 Oslo ", "Acme 12", "3M Corp 1", "12"])
    assert [tuple(r) for r in parse_keyed_names(keyed, "line", "start", on_error="drop").collect()] == [("12", "Oslo")]
    assert [tuple(r) for r in parse_keyed_names(keyed, "line", "end", on_error="drop").collect()] == [("12", "Acme"), ("1", "3M Corp")]
    routed = route_records(keyed, {"lead": F.col("line").rlike("^[0-9]"), "tail": F.col("line").rlike("[0-9]$")})
    assert sorted((r.line, r.route) for r in routed.collect()) == [
        ("12", "lead"), ("12", "tail"), ("12 Oslo ", "lead"), ("3M Corp 1", "lead"), ("3M Corp 1", "tail"),
        ("Acme 12", "tail")]
    assert [r.line for r in drop_lines_with_markers(keyed, ["Corp", "3M"]).collect()] == ["12 Oslo ", "Acme 12", "12"]
