"""Typing rules on odd text values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeledger.functions.parsing import (
    name_key,
    normalize_product,
    parse_date,
    parse_int,
    parse_money,
    status_rank,
    trimmed_or_null,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_int(spark):
    got = one_column(spark, ["3", " 4 ", "+2", "-1", "two", "1.0", "", None, "99999999999"], parse_int)
    assert got == [3, 4, 2, -1, None, None, None, None, None]


def test_parse_money_rounds_half_up(spark):
    got = one_column(
        spark,
        ["299.96999999999997", "12.345", "12.344", " 450 ", "N/A", "12,50", "$450.00", "abc", "-3.5", "5.", None],
        parse_money,
    )
    assert got == [Decimal("299.97"), Decimal("12.35"), Decimal("12.34"), Decimal("450.00"), None, None, None,
                   None, Decimal("-3.50"), None, None]


def test_parse_date_is_strict(spark):
    got = one_column(spark, ["2026-01-05", " 2026-01-05 ", "05/01/2026", "2026-02-30", "2026-1-5", None], parse_date)
    assert got == [dt.date(2026, 1, 5), dt.date(2026, 1, 5), None, None, None, None]


def test_status_rank(spark):
    got = one_column(spark, ["PLACED", " shipped ", "Delivered", "cancelled", "lost", None], status_rank)
    assert got == [1, 2, 3, 3, 0, 0]


def test_normalize_product(spark):
    got = one_column(spark, ["phone", "Phone ", " LAPTOP", "Gadget ", None], normalize_product)
    assert got == ["Phone", "Phone", "Laptop", "Gadget", None]


def test_name_key_full_case_mapping(spark):
    # Made-up names with characters whose upper case differs by locale rules.
    got = one_column(spark, [" straße ", "ösel ", "łucja"], name_key)
    assert got == ["STRASSE", "ÖSEL", "ŁUCJA"]


def test_trimmed_or_null(spark):
    assert one_column(spark, [" 12 ", "   ", None], trimmed_or_null) == ["12", None, None]
