"""Typing rules for landed text values.

Every landed value is text. These helpers turn it into typed columns with the
same rules everywhere (silver tables, quarantine reports, current tables), so a
value that one job rejects is rejected by all of them. They are plain Column
expressions: they stay inside whole-stage code generation and never call
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign and digits.
INT_PATTERN = r"^[+-]?[0-9]+$"
# A money amount: optional sign, digits, then optionally a point and digits.
MONEY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A calendar date written exactly as yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# The product catalogue, in its canonical spelling.
PRODUCTS = ("Phone", "Headphones", "Laptop", "Monitor", "Tablet")

# How far an order has progressed; delivered and cancelled are both final.
STATUS_RANKS = {"PLACED": 1, "SHIPPED": 2, "DELIVERED": 3, "CANCELLED": 3}

MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_or_null(c: Column | str) -> Column:
    """Text without outer spaces; empty text becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after trimming spaces."""
    return F.coalesce(F.trim(_col(c)) == "", F.lit(True))


def parse_int(c: Column | str) -> Column:
    """Trimmed text of an optional sign and digits as int, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_money(c: Column | str) -> Column:
    """Trimmed decimal text rounded half up to the cent, else NULL.

    ``299.96999999999997`` becomes 299.97. Junk such as ``N/A``, ``12,50`` or
    ``$450.00`` becomes NULL.
    """
    t = F.trim(_col(c))
    exact = t.try_cast("decimal(38,18)")
    return F.when(t.rlike(MONEY_PATTERN), F.round(exact, 2).try_cast(MONEY_TYPE))


def parse_date(c: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd`` text that names a real day, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def exact_date(c: Column | str) -> Column:
    """Text that is exactly ``yyyy-MM-dd``, without spaces around it, and names a real day, else NULL."""
    return F.when(_col(c).rlike(DATE_PATTERN), F.try_to_date(_col(c), "yyyy-MM-dd"))


def status_rank(c: Column | str) -> Column:
    """Progress rank of an order status after trimming and upper-casing.

    PLACED 1, SHIPPED 2, DELIVERED 3, CANCELLED 3, anything else or NULL 0.
    """
    s = F.upper(F.trim(_col(c)))
    expr = F.lit(0)
    for status, rank in STATUS_RANKS.items():
        expr = F.when(s == status, F.lit(rank)).otherwise(expr)
    return expr


def normalize_product(c: Column | str) -> Column:
    """Trimmed product; a catalogue name in any case gets its canonical spelling."""
    t = F.trim(_col(c))
    low = F.lower(t)
    expr = t
    for name in PRODUCTS:
        expr = F.when(low == name.lower(), F.lit(name)).otherwise(expr)
    return expr


def name_key(c: Column | str) -> Column:
    """Trimmed, upper-cased name with full Unicode case mapping (ß becomes SS)."""
    return F.upper(F.trim(_col(c)))
