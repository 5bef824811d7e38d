"""Streaming jobs over warehouse fact loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.functions.dates import days_between
from twinledger.functions.numbers import METRIC_TYPE

FACT_KEYS = ("siteCompanyGroupId", "date", "hotelKey", "enterpriseChannelId", "enterpriseSubChannelId")
DAY_KEYS = ("siteCompanyGroupId", "date")


def fact_totals(facts: DataFrame) -> DataFrame:
    """Totals per tenant, day, hotel, channel and sub-channel."""
    return facts.groupBy(*FACT_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.sum("transactions").alias("transactions"),
        F.sum("roomNights").alias("roomNights"),
        F.sum("revenue").cast(METRIC_TYPE).alias("revenue"),
    )


def cutoff(on_time_days: int) -> F.Column:
    """00:00 of the fact's day plus ``on_time_days`` days: loads before it are on time."""
    return F.to_timestamp(F.date_add("date", on_time_days))


def on_time_totals(facts: DataFrame, on_time_days: int = 8) -> DataFrame:
    """Per tenant and day, totals of loads that arrived before the cut-off, and the number of later ones."""
    on_time = F.col("loadedAt") < cutoff(on_time_days).cast(facts.schema["loadedAt"].dataType)
    return facts.groupBy(*DAY_KEYS).agg(
        F.count_if(on_time).alias("n_facts"),
        F.coalesce(F.sum(F.when(on_time, F.col("transactions"))), F.lit(0)).alias("bookings"),
        F.coalesce(F.sum(F.when(on_time, F.col("revenue"))), F.lit(0)).cast(METRIC_TYPE).alias("revenue"),
        F.count_if(~on_time).alias("n_dropped"))


def late_alerts(facts: DataFrame, late_after_days: int = 3) -> DataFrame:
    """One alert per fact loaded more than ``late_after_days`` calendar days after its day."""
    lateness = days_between("date", "loadedAt").cast("int")
    return facts.where(lateness > late_after_days).select(
        "date", "hotelKey", "siteCompanyGroupId", "enterpriseChannelId", "loadedAt", "revenue",
        lateness.alias("lateness"))
