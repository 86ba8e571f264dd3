"""Money handling: NaN cleaning, exact cent arithmetic and the text form used in alert details.

Amounts arrive as binary doubles.  Summing doubles on Spark depends on the
order in which partitions combine, which can flip a ``>=`` test at a
threshold, so every sum is taken over amounts rounded to cents as
``DECIMAL(28,2)`` and is exact whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(28,2)"


def clean_amount(amount: Column) -> Column:
    """The amount with NaN turned into null, so that it is skipped like a missing value."""
    return F.nanvl(amount, F.lit(None).cast("double"))


def cents(amount: Column) -> Column:
    """The amount rounded to cents as an exact decimal; null for null or NaN; an infinite amount or one that does not fit raises."""
    value = clean_amount(amount)
    endless = F.raise_error(F.lit("NUMERIC_VALUE_OUT_OF_RANGE: an amount is infinite")).cast(CENTS)
    return F.when(F.abs(value) == float("inf"), endless).otherwise(value.cast(CENTS))


def cent_sum(amount: Column) -> Column:
    """Exact sum of cent-rounded amounts, null when there is none."""
    return F.sum(cents(amount))


def cent_total(amount: Column) -> Column:
    """Exact sum of cent-rounded amounts as a double, 0 when there is none."""
    return F.coalesce(cent_sum(amount), F.lit(0).cast(CENTS)).cast("double")


def money_text(value: Column) -> Column:
    """Two decimals with one trailing zero dropped: 10000.0, 12345678.9, 50000.25.

    This is the established text form of amounts in alert details; it never
    switches to scientific notation.
    """
    text = value.cast("decimal(30,2)").cast("string")
    return F.regexp_replace(text, "0$", "")
