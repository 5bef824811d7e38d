"""Grouped sums in the two null conventions the reconciliation needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from twinledger.functions.numbers import METRIC_TYPE


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def regroup(df: DataFrame, keys: Sequence[str | Column], metrics: Sequence[str],
            dtype: DataType = METRIC_TYPE) -> DataFrame:
    """One row per key; metrics summed with missing counting 0 (an all-missing group sums to 0).

    Spark adds partial sums before the shuffle, so a hot key costs one row per input partition.
    """
    return df.groupBy(*keys).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(dtype).alias(m) for m in metrics]
    )


def aggregate(df: DataFrame, keys: Sequence[str | Column], measures: dict[str, Column | str],
              dtype: DataType | None = METRIC_TYPE) -> DataFrame:
    """One row per key; SQL sums where nulls are skipped and an all-null group stays null."""
    aggs = []
    for name, expr in measures.items():
        total = F.sum(_c(expr))
        aggs.append((total.cast(dtype) if dtype is not None else total).alias(name))
    return df.groupBy(*keys).agg(*aggs)
