"""Randomised checks against plain-Python definitions of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linewise.operators.ordering import dense_number, number_rows
from linewise.operators.parsing import parse_integers, tokenize

# Characters chosen to hit every separator rule: the five separators, other
# white space that must stay inside tokens, punctuation and non-ASCII letters.
ALPHABET = ["a", "B", ",", " ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "　", "é", "Ж", "漢", "😀"]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)
INTEGER_LIKE = st.text(alphabet=list("0123456789+- .x١"), max_size=12) | st.integers(-(2**33), 2**33).map(str)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(lines=LINES)
def test_tokens_match_the_definition(lines_df, lines):
    got = [(r.byte_offset, r.token_index, r.word) for r in tokenize(lines_df(lines), keep=["byte_offset"]).collect()]
    expected, offset = [], 0
    for line in lines:
        expected += [(offset, i, w) for i, w in enumerate(re.findall(r"[^ \t\n\r\f]+", line))]
        offset += len(line.encode("utf-8")) + 1
    assert got == expected


@SETTINGS
@given(lines=st.lists(INTEGER_LIKE, min_size=1, max_size=60))
def test_integers_match_the_definition(lines_df, lines):
    got = [r.value for r in parse_integers(lines_df(lines)).collect()]
    expected = [
        int(s) for s in lines
        if re.fullmatch(r"[+-]?[0-9]+", s, flags=re.ASCII) and -(2**31) <= int(s) < 2**31
    ]
    assert got == expected


@SETTINGS
@given(values=st.lists(st.integers(-50, 50) | st.sampled_from([7, 7, 7, -(2**31), 2**31 - 1]), max_size=200),
       buckets=st.integers(1, 9), cell=st.integers(1, 40))
def test_number_rows_matches_sorting(spark, values, buckets, cell):
    df = spark.createDataFrame([(v,) for v in values], "value int")
    got = sorted((r.position, r.value) for r in number_rows(df, "value", buckets=buckets, cell_rows=cell).collect())
    assert got == list(enumerate(sorted(values), start=1))


def test_dense_number_with_long_shared_prefixes(spark):
    lines = ["a" * 300 + tail for tail in ["x", "y", "", "xa", "b" * 5]] + ["a" * 299, "b", ""] * 2
    df = spark.createDataFrame([(s,) for s in lines], "line string").repartition(4)
    got = sorted((r.position, r.line) for r in dense_number(df, "line", buckets=6).collect())
    assert got == list(enumerate(sorted(set(lines), key=lambda s: s.encode()), start=1))
