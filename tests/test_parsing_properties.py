"""Typing rules agree with a plain Python statement of the same rules on random text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeledger.functions.parsing import parse_date, parse_int, parse_money

NUMBERISH = st.text(alphabet="0123456789+-., $aN/", min_size=0, max_size=24)
MONEY = st.builds(
    lambda sign, whole, frac, pad: f"{pad}{sign}{whole}{'.' + frac if frac else ''}{pad}",
    st.sampled_from(["", "+", "-"]),
    st.text(alphabet="0123456789", min_size=1, max_size=17),
    st.text(alphabet="0123456789", min_size=0, max_size=18),
    st.sampled_from(["", " ", "  "]),
)
DATEISH = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1000, 9999), st.integers(0, 13),
              st.integers(0, 32)),
    st.text(alphabet="0123456789-/ ", min_size=0, max_size=12),
)


def spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def py_int(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def py_money(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 16 else None


def py_date(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(NUMBERISH, MONEY), min_size=20, max_size=80))
def test_int_and_money_rules(spark, values):
    assert spark_values(spark, values, parse_int) == [py_int(v) for v in values]
    assert spark_values(spark, values, parse_money) == [py_money(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(st.lists(DATEISH, min_size=20, max_size=80))
def test_date_rule(spark, values):
    assert spark_values(spark, values, parse_date) == [py_date(v) for v in values]
