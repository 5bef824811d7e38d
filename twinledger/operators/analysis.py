"""Breakdowns of a comparison: by day, by channel, one-sided rows, brand conflicts, top gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinledger.functions.numbers import METRIC_TYPE

KEYS = ("hotelCode", "date", "channelName", "subChannelName")


def _money(col: Column) -> Column:
    return F.coalesce(col, F.lit(0)).cast(METRIC_TYPE)


def _flagged() -> Column:
    return F.count_if(F.col("hasDiff") == 1)


def by_date(comparison: DataFrame) -> DataFrame:
    """Rows, flagged rows, one-sided rows and net revenue gap per date."""
    return comparison.groupBy("date").agg(
        F.count("*").alias("n_rows"),
        _flagged().alias("n_mismatches"),
        F.count_if(F.col("brand_right").isNull()).alias("n_left_only"),
        F.count_if(F.col("brand_left").isNull()).alias("n_right_only"),
        _money(F.sum("revenue_diff")).alias("revenue_diff"),
    )


def by_channel(comparison: DataFrame) -> DataFrame:
    """Flagged rows and metric gaps per channel and sub-channel."""
    return comparison.groupBy("channelName", "subChannelName").agg(
        F.count("*").alias("n_rows"),
        _flagged().alias("n_mismatches"),
        _money(F.sum("bookings_diff")).alias("bookings_diff"),
        _money(F.sum("revenue_diff")).alias("revenue_diff"),
        _money(F.sum(F.abs("revenue_diff"))).alias("abs_revenue_diff"),
    )


def top_gaps(comparison: DataFrame, k: int = 20, by: str = "hotelCode") -> DataFrame:
    """The ``k`` hotels with the largest total absolute revenue gap, ranked from 1.

    Per-hotel totals are one row per hotel, so the final ordering sees a small table; ties go to
    the lower code in binary order.
    """
    totals = comparison.groupBy(by).agg(
        _money(F.sum(F.abs("revenue_diff"))).alias("abs_revenue_diff"),
        _flagged().alias("n_mismatches"),
    )
    top = totals.orderBy(F.col("abs_revenue_diff").desc(), F.col(by).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("abs_revenue_diff").desc(), F.col(by).asc())).cast("int"))
    return ranked.select("rank", by, "abs_revenue_diff", "n_mismatches")


def one_sided(comparison: DataFrame) -> DataFrame:
    """Rows present in only one system, per side, channel and sub-channel, with their revenue."""
    side = (F.when(F.col("brand_right").isNull(), F.lit("left_only"))
            .when(F.col("brand_left").isNull(), F.lit("right_only")))
    revenue = F.when(side == "left_only", F.col("revenue_left")).otherwise(F.col("revenue_right"))
    return (
        comparison.select(side.alias("side"), "channelName", "subChannelName", revenue.alias("revenue"))
        .where(F.col("side").isNotNull())
        .groupBy("side", "channelName", "subChannelName")
        .agg(F.count("*").alias("n_rows"), _money(F.sum("revenue")).alias("revenue"))
    )


def brand_conflicts(comparison: DataFrame) -> DataFrame:
    """Distinct pairs of differing brand spellings that meet on one key."""
    return (
        comparison.where(F.col("brand_left").isNotNull() & F.col("brand_right").isNotNull()
                         & (F.col("brand_left") != F.col("brand_right")))
        .groupBy("brand_left", "brand_right")
        .agg(F.count("*").alias("n_rows"), _flagged().alias("n_flagged"))
    )


def repeated_keys(side: DataFrame, label: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Join keys held by two or more rows of one prepared side."""
    return (
        side.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), F.count_distinct("brand").alias("n_brands"))
        .where(F.col("n_rows") >= 2)
        .select(F.lit(label).alias("side"), *keys, "n_rows", "n_brands")
    )


def daily_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Daily totals of bookings and revenue per side and their difference (each row counted once)."""
    lt = left.groupBy("date").agg(_money(F.sum("bookings")).alias("bookings_left"),
                                  _money(F.sum("revenue")).alias("revenue_left"))
    rt = right.groupBy("date").agg(_money(F.sum("bookings")).alias("bookings_right"),
                                   _money(F.sum("revenue")).alias("revenue_right"))
    joined = lt.join(rt, "date", "full")
    filled = {c: _money(F.col(c)) for c in ("bookings_left", "bookings_right", "revenue_left", "revenue_right")}
    return joined.withColumns(filled).select(
        "date", "bookings_left", "bookings_right", "revenue_left", "revenue_right",
        (F.col("revenue_left") - F.col("revenue_right")).cast(METRIC_TYPE).alias("revenue_diff"),
    )


def unknown_hotels(left: DataFrame, hotels: DataFrame) -> DataFrame:
    """Prepared feed codes that match no warehouse hotel code once hyphens are removed."""
    known = hotels.select(F.translate("hotelCode", "-", "").alias("hotelCode")).distinct()
    return (
        left.join(known, "hotelCode", "left_anti")
        .groupBy("hotelCode")
        .agg(F.count("*").alias("n_rows"), _money(F.sum("revenue")).alias("revenue"))
    )


def distinct_hotels_per_day(left: DataFrame, right: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct hotels per side and day (HyperLogLog++, relative error ``rsd``)."""
    def per_day(df: DataFrame, label: str) -> DataFrame:
        return df.groupBy("date").agg(F.approx_count_distinct("hotelCode", rsd).alias("n_hotels")) \
            .select(F.lit(label).alias("side"), "date", "n_hotels")
    return per_day(left, "left").unionByName(per_day(right, "right"))


def gap_quantiles(comparison: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                  accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of |revenue_diff| over flagged rows; null values when none are flagged."""
    qs = list(quantiles)
    approx = F.percentile_approx(F.abs("revenue_diff"), qs, accuracy)
    empty = F.array(*[F.lit(None).cast(METRIC_TYPE) for _ in qs])
    values = comparison.where(F.col("hasDiff") == 1).agg(F.coalesce(approx, empty).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("value"))
    return values.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("value").cast(METRIC_TYPE))


def audit_sample(comparison: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of comparison rows.

    Each row is kept when a hash of its content, its occurrence number among identical rows and
    the seed falls below ``fraction``; unlike ``DataFrame.sample`` the outcome does not depend on
    how a shuffle happened to order rows.
    """
    cols = comparison.columns
    counted = comparison.groupBy(*cols).count()
    exploded = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("count"))).alias("occurrence"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("occurrence")), F.lit(1_000_000))
    return exploded.where(bucket < F.lit(int(round(fraction * 1_000_000)))).select(*cols)
