"""Alignment of two prepared sides and the per-row comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from twinledger.functions.numbers import METRIC_TYPE, diff, has_diff, or_zero

JOIN_KEYS = ("hotelCode", "date", "channelName", "subChannelName")
METRICS = ("bookings", "roomNights", "revenue")
SUFFIXES = ("_left", "_right")


def align(left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes: tuple[str, str] = SUFFIXES
          ) -> DataFrame:
    """Full outer equi-join on ``keys``; every other column gets its side's suffix.

    Keys are merged (taken from whichever side has them).  Every pair of rows sharing a key gives
    one row, so repeated keys multiply.
    """
    sl, sr = suffixes
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    lsel = left.select(*keys, *[F.col(c).alias(c + sl) for c in lcols])
    rsel = right.select(*keys, *[F.col(c).alias(c + sr) for c in rcols])
    return lsel.join(rsel, list(keys), "full")


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str] = JOIN_KEYS,
              metrics: Sequence[str] = METRICS, carry: Sequence[str] = ("brand",), tolerance: str = "0.01",
              dtype: DataType = METRIC_TYPE, suffixes: tuple[str, str] = SUFFIXES
              ) -> DataFrame:
    """Compare two prepared sides.

    Output columns: the keys; for each side the carried columns then the metrics; one ``_diff``
    per metric (left minus right, unrounded); ``hasDiff``, 0 when every absolute diff is strictly
    below ``tolerance``, else 1.  A side without a row gets metrics 0 and null carried columns, so a
    one-sided row of zeros is not flagged.  Carried columns are neither joined on nor compared.
    """
    sl, sr = suffixes
    cols = list(carry) + list(metrics)
    joined = align(left.select(*keys, *cols), right.select(*keys, *cols), keys, suffixes)
    side_cols = []
    for s in (sl, sr):
        side_cols += [F.col(c + s) for c in carry]
        side_cols += [or_zero(m + s, dtype).alias(m + s) for m in metrics]
    diffs = [diff(or_zero(m + sl, dtype), or_zero(m + sr, dtype), dtype).alias(m + "_diff") for m in metrics]
    flag = has_diff([F.col(m + "_diff") for m in metrics], tolerance, dtype).alias("hasDiff")
    return joined.select(*keys, *side_cols, *diffs).select("*", flag)


def mismatches(comparison: DataFrame) -> DataFrame:
    """The flagged rows of a comparison."""
    return comparison.where(F.col("hasDiff") == 1)


def is_double(dtype: DataType) -> bool:
    return isinstance(dtype, DoubleType)
