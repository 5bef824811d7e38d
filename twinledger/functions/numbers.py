"""Lenient metric parsing, zero fill, differences and the tolerance flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType

# Metrics are exact decimals by default, so a one-cent gap is always a mismatch and sums do not
# depend on the order rows are added in.
METRIC_TYPE = DecimalType(18, 4)

# A plain decimal literal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# What counts as a number where metrics are doubles: also ``.5``, ``5.`` and exponents.
FLOATING = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_plain_number(col: Column | str) -> Column:
    """True when the text, trimmed of spaces, is a plain decimal literal; null for null text."""
    return F.trim(_c(col)).rlike(PLAIN_DECIMAL)


def to_number(col: Column | str, dtype: DataType = METRIC_TYPE) -> Column:
    """Read report text as a number; anything that is not a literal of the type becomes null.

    ``n/a``, empty text, ``-``, ``NaN`` and thousands separators are missing values.  Values that
    overflow the target type are missing too.
    """
    text = F.trim(_c(col))
    pattern = FLOATING if isinstance(dtype, DoubleType) else PLAIN_DECIMAL
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def or_zero(col: Column | str, dtype: DataType = METRIC_TYPE) -> Column:
    """Missing becomes zero (of the metric type)."""
    return F.coalesce(_c(col).cast(dtype), F.lit(0).cast(dtype))


def nan_to_null(col: Column | str) -> Column:
    """For doubles: NaN counts as missing."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def diff(left: Column | str, right: Column | str, dtype: DataType = METRIC_TYPE) -> Column:
    """Signed difference, left minus right, unrounded, in the metric type."""
    return (_c(left) - _c(right)).cast(dtype)


def has_diff(diffs: Sequence[Column | str], tolerance: float | str = "0.01",
             dtype: DataType = METRIC_TYPE) -> Column:
    """0 when every absolute difference is strictly below the tolerance, else 1.

    Written as "not below" so that a NaN or null difference is flagged.
    """
    tol = F.lit(str(tolerance)).cast(dtype) if not isinstance(dtype, DoubleType) else F.lit(float(tolerance))
    within = F.lit(True)
    for d in diffs:
        within = within & F.coalesce(F.abs(_c(d)) < tol, F.lit(False))
    return F.when(within, F.lit(0)).otherwise(F.lit(1)).cast("int")
