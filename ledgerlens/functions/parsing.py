"""Validation and typing of raw text fields from landed ledger CSV lines.

A field is numeric when, after trimming spaces, it is a decimal number with
an optional sign, fraction and exponent.  Thousands separators, ``NaN``,
``n/a`` and empty fields are not numeric.  Identifiers and steps must also
be whole numbers (``12.0`` reads as 12).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A plain number with a digit other than 0 after the point.
FRACTION_PATTERN = r"^[^eE]*\.[0-9]*[1-9][0-9]*\z"


def is_numeric(field: Column) -> Column:
    """True when the trimmed field is a decimal number that a DOUBLE can hold; false for null."""
    text = F.trim(field)
    return F.coalesce(text.rlike(NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < float("inf")), F.lit(False))


def as_double(field: Column) -> Column:
    """The field as DOUBLE when numeric, else null."""
    return F.when(is_numeric(field), F.trim(field).try_cast("double"))


def _as_wide_decimal(field: Column) -> Column:
    return F.when(is_numeric(field), F.trim(field).try_cast("decimal(38,18)"))


def is_whole_number(field: Column) -> Column:
    """True when the field is numeric with no fractional part and fits a BIGINT."""
    d = _as_wide_decimal(field)
    return F.coalesce(
        (d == F.floor(d)) & ~F.trim(field).rlike(FRACTION_PATTERN)
        # A tiny number such as 1e-30 is 0 as a decimal, but not as a double.
        & (d.cast("double") == as_double(field)) & d.between(-9223372036854775808, 9223372036854775807),
        F.lit(False),
    )


def as_bigint(field: Column) -> Column:
    """The field as BIGINT when it is a whole number, else null."""
    return F.when(is_whole_number(field), _as_wide_decimal(field).cast("bigint"))


def as_flag(field: Column) -> Column:
    """0 or 1 when the trimmed field is '0' or '1', else null."""
    t = F.trim(field)
    return F.when(t == "0", F.lit(0)).when(t == "1", F.lit(1)).cast("int")


def is_blank(field: Column) -> Column:
    """True when the field is null or empty after trimming spaces."""
    return field.isNull() | (F.trim(field) == "")


def stripped(col: Column) -> Column:
    """Text without surrounding white space of any script."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+\z", "")
