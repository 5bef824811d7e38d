"""Data-quality checks on the raw tables: drops, duplicates, lateness, coverage and labels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.functions.dates import days_between, parse_date
from twinledger.functions.json_attrs import json_scalar, json_state
from twinledger.functions.labels import LABEL_RULES, Rule, canonical_label
from twinledger.functions.numbers import METRIC_TYPE, is_plain_number
from twinledger.operators.star import bounded_broadcast, hotel_dimension

MAX_BROADCAST_HASHES = 2_000_000  # about 50 MB


def _money(col: Column) -> Column:
    return col.cast(METRIC_TYPE)


def dropped_by_star_join(facts: DataFrame, hotels: DataFrame, channels: DataFrame,
                         sub_channels: DataFrame) -> DataFrame:
    """Facts the star join drops, per tenant and missing dimension (a fact can count under several).

    Facts are first summed per tenant and surrogate keys, so the anti-joins see one row per key
    combination whatever the skew of the fact table.
    """
    keyed = facts.groupBy("siteCompanyGroupId", "hotelKey", "enterpriseChannelId", "enterpriseSubChannelId").agg(
        F.count("*").alias("n_facts"), F.sum("revenue").alias("revenue"))
    checks = [
        ("missing_hotel", "hotelKey", hotels.select("hotelKey").distinct()),
        ("missing_channel", "enterpriseChannelId", channels.select("enterpriseChannelId").distinct()),
        ("missing_sub_channel", "enterpriseSubChannelId", sub_channels.select("enterpriseSubChannelId").distinct()),
    ]
    parts = []
    for reason, key, dim in checks:
        missing = keyed.join(dim, key, "left_anti")
        parts.append(missing.groupBy("siteCompanyGroupId").agg(
            F.sum("n_facts").cast("bigint").alias("n_facts"), _money(F.sum("revenue")).alias("revenue"))
            .select("siteCompanyGroupId", F.lit(reason).alias("reason"), "n_facts", "revenue"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sub_channel_owner_conflicts(facts: DataFrame, sub_channels: DataFrame) -> DataFrame:
    """Facts whose sub-channel is owned by another channel than the fact's own."""
    owners = bounded_broadcast(sub_channels.select(
        "enterpriseSubChannelId", F.col("enterpriseChannelId").alias("owner_channel_id")).distinct())
    keyed = facts.groupBy("siteCompanyGroupId", "enterpriseChannelId", "enterpriseSubChannelId").agg(
        F.count("*").alias("n_facts"), F.sum("revenue").alias("revenue"))
    return (
        keyed.join(owners, "enterpriseSubChannelId")
        .where(F.col("owner_channel_id") != F.col("enterpriseChannelId"))
        .select("siteCompanyGroupId", "enterpriseChannelId", "enterpriseSubChannelId", "owner_channel_id",
                "n_facts", _money(F.col("revenue")).alias("revenue"))
    )


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Groups of identical rows (nulls equal) with more than one member, and their size.

    Rows are counted by a hash first, as tables of whole rows take several times the memory. Only rows whose
    hash repeats are then grouped by their columns.
    """
    cols = list(columns or df.columns)
    hashed = df.select(*cols, F.xxhash64(*cols).alias("_row_hash"))
    repeated = hashed.groupBy("_row_hash").count().where("count > 1").select("_row_hash")
    few = repeated.limit(MAX_BROADCAST_HASHES + 1).count() <= MAX_BROADCAST_HASHES
    suspects = hashed.join(repeated.hint("broadcast" if few else "shuffle_hash"), "_row_hash", "left_semi")
    return suspects.groupBy(*cols).agg(F.count("*").alias("n_copies")).where(F.col("n_copies") > 1)


def late_facts(facts: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per tenant and day: facts, late facts (loaded more than N days after their day), worst lateness."""
    lateness = days_between("date", "loadedAt")
    late = lateness > late_after_days
    return facts.groupBy("siteCompanyGroupId", "date").agg(
        F.count("*").alias("n_facts"),
        F.count_if(late).alias("n_late"),
        F.max(lateness).cast("int").alias("max_lateness"),
        F.coalesce(F.sum(F.when(late, F.col("revenue"))), F.lit(0)).cast(METRIC_TYPE).alias("late_revenue"),
    )


def late_feed(feed_rows: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per site and report day: rows, rows fetched more than N days late, worst lateness."""
    day = parse_date("report_date")
    lateness = days_between(day, "fetched_at")
    return (
        feed_rows.where(day.isNotNull())
        .groupBy("site_id", day.alias("report_date"))
        .agg(F.count("*").alias("n_rows"), F.count_if(lateness > late_after_days).alias("n_late"),
             F.max(lateness).cast("int").alias("max_lateness"))
    )


def coverage_gaps(feed_rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Site and day pairs in ``start``..``end`` with no feed row at all."""
    sites = feed_rows.select("site_id").distinct()
    days = sites.select("site_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    present = feed_rows.select("site_id", F.col("report_date").alias("day_text")).distinct()
    return (
        days.join(present, (days.site_id == present.site_id)
                  & (F.date_format(days.day, "yyyy-MM-dd") == present.day_text), "left_anti")
        .select("site_id", "day")
    )


def attribute_quality(hotels: DataFrame, path: str = "$.enterprise.brand") -> DataFrame:
    """Hotels per tenant by the state of one JSON attribute."""
    dim = hotel_dimension(hotels, "siteCompanyGroupId", "hotelAttributes")
    return (
        dim.select("siteCompanyGroupId", "hotelKey", json_state("hotelAttributes", path).alias("state"))
        .groupBy("siteCompanyGroupId", "state")
        .agg(F.count_distinct("hotelKey").alias("n_hotels"))
    )


def brand_attributes(hotels: DataFrame) -> DataFrame:
    """Brand, market and strMarket of each hotel ('' when missing or not a scalar)."""
    dim = hotel_dimension(hotels, "hotelCode", "hotelAttributes")
    return dim.select(
        "hotelKey", "hotelCode",
        json_scalar("hotelAttributes", "$.enterprise.brand").alias("brand"),
        json_scalar("hotelAttributes", "$.enterprise.market").alias("market"),
        json_scalar("hotelAttributes", "$.enterprise.strMarket").alias("strMarket"),
    )


def label_map(feed_rows: DataFrame, columns: Sequence[str] = ("placement", "sub_placement"),
              rules: tuple[Rule, ...] = LABEL_RULES) -> DataFrame:
    """Every raw label with its canonical form and row count."""
    parts = []
    for c in columns:
        counted = feed_rows.groupBy(F.col(c).alias("raw_value")).agg(F.count("*").alias("n_rows"))
        parts.append(counted.select(
            F.lit(c).alias("column_name"), "raw_value",
            F.coalesce(canonical_label("raw_value", rules), F.lit("")).alias("canonical"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def code_variants(feed_rows: DataFrame, hotels: DataFrame) -> DataFrame:
    """Normalized hotel codes spelled two or more ways across the feed and the hotel dimension."""
    feed = feed_rows.where(F.col("hotel_id").isNotNull()).groupBy(F.col("hotel_id").alias("raw")).agg(
        F.count("*").alias("n_feed_rows")).withColumn("n_hotel_rows", F.lit(0).cast("bigint"))
    dim = hotels.groupBy(F.col("hotelCode").alias("raw")).agg(
        F.count("*").alias("n_hotel_rows")).withColumn("n_feed_rows", F.lit(0).cast("bigint"))
    raw = feed.unionByName(dim)
    return (
        raw.groupBy(F.translate("raw", "-", "").alias("hotelCode"))
        .agg(F.array_sort(F.collect_set("raw")).alias("variants"),
             F.sum("n_feed_rows").cast("bigint").alias("n_feed_rows"),
             F.sum("n_hotel_rows").cast("bigint").alias("n_hotel_rows"))
        .where(F.size("variants") >= 2)
    )


def metric_parse_audit(feed_rows: DataFrame,
                       columns: Sequence[str] = ("transactions", "profit", "custom_decimal_4", "custom_integer_3")
                       ) -> DataFrame:
    """Per report day and metric column: rows, null cells, and cells that are not plain numbers."""
    aggs = [F.count("*").alias("n_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~is_plain_number(c)).alias(f"{c}__bad"))
    per_day = feed_rows.groupBy("report_date").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                                 F.col(f"{c}__bad").alias("n_unparseable")) for c in columns])
    return per_day.select("report_date", "n_rows", F.inline(entries)).select(
        "report_date", "column_name", "n_rows", "n_null", "n_unparseable")


def heavy_hitters(facts: DataFrame, key: str = "hotelKey", threshold: float = 0.0075) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows, with exact row counts.

    Per-key counts are combined map-side before the shuffle; the total is a scalar subquery, so
    no table is broadcast or collected.
    """
    total = facts.select(F.count("*")).scalar()
    counts = facts.groupBy(key).agg(F.count("*").alias("est_rows"))
    return counts.where(F.col("est_rows") >= total * F.lit(threshold))
