"""Property tests: Spark expressions against plain-Python statements of the same rules.

Inputs are random strings built from the characters that matter to each rule
(digits, separators, spaces, signs, letters); each example is a batch of
strings checked in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labormart.functions.expressions import is_non_blank, normalize_key, parse_lenient_date, to_double_strict

DATE_CHARS = st.sampled_from(list("0123456789-- /:Tx"))
NUMBER_CHARS = st.sampled_from(list("0123456789.+-eE ,xn/a\t"))
KEY_CHARS = st.sampled_from(list("abcAB éÉçÇ\t-'"))

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def python_date(text: str):
    m = re.match(r" *([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?![0-9])", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def python_number(text: str):
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def _dates():
    prefix = st.sampled_from(["", " ", "  "])
    core = st.builds(
        lambda y, m, d: f"{y:04d}-{m}-{d}",
        st.integers(1900, 2100),
        st.integers(0, 13).map(lambda v: str(v) if v % 2 else f"{v:02d}"),
        st.integers(0, 32).map(lambda v: str(v) if v % 3 else f"{v:02d}"),
    )
    tail = st.text(DATE_CHARS, max_size=6)
    return st.one_of(st.builds(lambda p, c, t: p + c + t, prefix, core, tail), st.text(DATE_CHARS, max_size=14))


@SETTINGS
@given(st.lists(_dates(), min_size=50, max_size=300))
def test_lenient_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_lenient_date("t")).collect()]
    assert got == [python_date(t) for t in texts]


@SETTINGS
@given(st.lists(st.text(NUMBER_CHARS, max_size=10), min_size=50, max_size=300))
def test_strict_number_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_double_strict("t")).collect()]
    assert got == [python_number(t) for t in texts]


@SETTINGS
@given(st.lists(st.text(KEY_CHARS, max_size=8), min_size=50, max_size=300))
def test_key_and_blank_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(normalize_key("t"), is_non_blank("t")).collect()
    assert [r[0] for r in rows] == [t.strip(" ").upper() for t in texts]
    assert [r[1] for r in rows] == [t.strip(" ") != "" for t in texts]
