"""Python-pattern translation keeps re.search results, checked on made-up text."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from wayline.functions.text import group_matches, java_pattern, strip_ws

PATTERNS = [
    r"(.*)(?P<pubMillis>\d{13})}$",
    r".*(?P<pubMillis>\d+)}$",
    r"(.*?)(?P<pubMillis>\d{2,4})x",
    r"(?P<subtype>AB|CD)+(.*)(?P<pubMillis>\d{3})}$",
    r"(.*)\1(?P<pubMillis>\d)",
]

TEXT = st.text(alphabet="0123456789}{ABCDx\n\r\t ,", max_size=30)


@pytest.mark.parametrize("pattern", PATTERNS)
def test_search_and_group_match_python(spark, pattern):
    samples = ["x" * 5 + "1234567890123}", "ab\n1234567890123}", "1234}", "AB x 123}", "CDAB99}",
               "zz\nAB\n123}", "12x 1234x", "aa1", "  1234567890123}\r\n", "}{" * 10 + "5}"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = df.select("s", group_matches(F.col("s"), pattern, "pubMillis").alias("found")).collect()
    for row in got:
        m = re.search(pattern, row.s)
        assert bool(row.found) == bool(m), (pattern, row.s)
        if m:
            assert row.found[0] == m.group("pubMillis"), (pattern, row.s)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_search_matches_python_on_random_text(spark, texts):
    pattern = PATTERNS[1]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(group_matches(F.col("s"), pattern, "pubMillis").alias("found")).collect()
    for t, row in zip(texts, got):
        m = re.search(pattern, t)
        assert bool(row.found) == bool(m)
        if m:
            assert row.found[0] == m.group("pubMillis")


def test_leading_dot_star_gets_line_start_lookbehind():
    assert java_pattern(PATTERNS[0]).startswith("(?d)(?<![^\\n])")
    assert "(?<!" not in java_pattern(PATTERNS[4])
    assert "(?<!" not in java_pattern("(.*|x)y")


def test_strip_removes_tabs_cr_lf_and_spaces(spark):
    row = spark.createDataFrame([(" \t{a}\r\n ",)], "s string").select(strip_ws(F.col("s")).alias("t")).first()
    assert row.t == "{a}"
