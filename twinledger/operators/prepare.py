"""The two sides of the reconciliation, each brought to the comparison grain.

The steps and their order are part of the meaning, and the sides are deliberately not
symmetric: only the feed gets the exclusion, the null fill and the regrouping after cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from twinledger.config import ReconcileConfig
from twinledger.functions.dates import date_key, in_range, text_in_range
from twinledger.functions.json_attrs import json_scalar
from twinledger.functions.labels import canonical_label, fold_case, strip_chars
from twinledger.functions.numbers import nan_to_null, to_number
from twinledger.operators.aggregate import aggregate, regroup
from twinledger.operators.filters import exclude, filters_condition
from twinledger.operators.star import channel_dimension, hotel_dimension, sub_channel_dimension

# Report fields renamed to the comparison's canonical names.
FEED_RENAMES: dict[str, str] = {
    "report_date": "date",
    "hotel_id": "hotelCode",
    "hotel_chain": "brand",
    "placement": "channelName",
    "sub_placement": "subChannelName",
    "transactions": "bookings",
    "custom_integer_3": "roomNights",
    "profit": "revenue",
    "custom_decimal_4": "consumedRevenue",
}
FEED_KEYS = ("date", "hotelCode", "brand", "channelName", "subChannelName")
WAREHOUSE_KEYS = ("date", "channelName", "subChannelName", "hotelCode", "brand")
METRICS = ("bookings", "roomNights", "revenue")
# Measures of the warehouse report and the fact columns they sum.
MEASURES = {"bookings": "transactions", "roomNights": "roomNights", "revenue": "revenue",
            "consumedRevenue": "consumedRevenue"}
BRAND_PATH = "$.enterprise.brand"


def conform(df: DataFrame, mapping: dict[str, str] = FEED_RENAMES) -> DataFrame:
    """Rename source fields to canonical names."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def fill_keys(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Missing key values become ''."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in columns})


def feed_condition(cfg: ReconcileConfig) -> Column:
    """Whether a feed row is of the site and window and passes the report filters."""
    return ((F.col("site_id") == cfg.site_id) & text_in_range("report_date", cfg.start, cfg.end)
            & filters_condition(cfg.feed_filters))


def select_feed(feed_rows: DataFrame, cfg: ReconcileConfig) -> DataFrame:
    """Feed rows of the site and window that pass the report filters (all pushed to the scan)."""
    return feed_rows.where(feed_condition(cfg))


def clean_feed(rows: DataFrame, cfg: ReconcileConfig, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rename, fold case, strip hyphens, drop the excluded channel, rewrite labels, fill keys, parse.

    ``carry`` names input columns passed through unchanged.
    """
    df = conform(rows).select(
        *carry,
        "date",
        strip_chars("hotelCode", "-").alias("hotelCode"),
        "brand",
        fold_case("channelName").alias("channelName"),
        fold_case("subChannelName").alias("subChannelName"),
        *cfg.metrics,
    )
    df = exclude(df, "channelName", cfg.excluded_channel)
    df = df.withColumn("subChannelName", canonical_label("subChannelName", cfg.label_rules))
    df = fill_keys(df, FEED_KEYS)
    parsed = {m: to_number(m, cfg.metric_type) for m in cfg.metrics}
    if isinstance(cfg.metric_type, DoubleType):
        parsed = {m: nan_to_null(c) for m, c in parsed.items()}
    return df.withColumns(parsed)


def prepare_feed(feed_rows: DataFrame, cfg: ReconcileConfig) -> DataFrame:
    """Left side: one row per (date, hotelCode, brand, channelName, subChannelName), metrics summed."""
    cleaned = clean_feed(select_feed(feed_rows, cfg), cfg)
    return regroup(cleaned, FEED_KEYS, cfg.metrics, cfg.metric_type).select(*FEED_KEYS, *cfg.metrics)


def warehouse_hotels(hotels: DataFrame, countries: tuple[str, ...], extra: dict[str, Column] | None = None) -> DataFrame:
    """Hotels of the given countries with their brand attribute extracted once per hotel."""
    dim = hotel_dimension(hotels, "hotelCode", "countryCode", "hotelAttributes")
    if countries:
        dim = dim.where(F.col("countryCode").isin(list(countries)))
    cols = {"brand": json_scalar("hotelAttributes", BRAND_PATH, "")}
    cols.update(extra or {})
    return dim.select("hotelKey", "hotelCode", *[c.alias(n) for n, c in cols.items()])


def window_facts(facts: DataFrame, cfg: ReconcileConfig) -> DataFrame:
    """Facts of the tenant and window (all pushed to the scan)."""
    return facts.where(in_range("date", cfg.start, cfg.end) & (F.col("siteCompanyGroupId") == cfg.company_group_id))


def join_report_dimensions(sums: DataFrame, hotels: DataFrame, channels: DataFrame, sub_channels: DataFrame,
                           countries: tuple[str, ...], extra: dict[str, Column] | None = None) -> DataFrame:
    """Give facts, or sums of them, their hotel, channel and sub-channel; those without one vanish."""
    return (
        sums.join(warehouse_hotels(hotels, countries, extra), "hotelKey")
        .join(channel_dimension(channels, "channelName"), "enterpriseChannelId")
        .join(sub_channel_dimension(sub_channels, "subChannelName"), "enterpriseSubChannelId")
    )


def warehouse_report(facts: DataFrame, hotels: DataFrame, channels: DataFrame, sub_channels: DataFrame,
                     company_group_id: int | None, start, end, countries: tuple[str, ...] = ("USA", "CAN"),
                     measures: tuple[str, ...] = ("bookings", "roomNights", "revenue", "consumedRevenue"),
                     extra_fact_keys: dict[str, Column] | None = None,
                     extra_hotel_keys: dict[str, Column] | None = None) -> DataFrame:
    """The warehouse report query: star join, filters, sums by day, channel, sub-channel, hotel, brand.

    Facts are first summed by their surrogate keys (plus any extra fact-level keys), so the joins
    see one row per fact group instead of one per load; a hotel holding a third of all facts
    becomes a few hundred rows before any join.  Sums skip nulls and an all-null sum stays null.
    Labels and codes are returned as stored.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & in_range("date", start, end)
    if company_group_id is not None:
        cond = cond & (F.col("siteCompanyGroupId") == company_group_id)
    extra_fact_keys = extra_fact_keys or {}
    fact_keys = ["date", "hotelKey", "enterpriseChannelId", "enterpriseSubChannelId"]
    grouped = aggregate(
        facts.where(cond).withColumns(extra_fact_keys),
        fact_keys + list(extra_fact_keys),
        {m: MEASURES[m] for m in measures},
        dtype=None,
    )
    joined = join_report_dimensions(grouped, hotels, channels, sub_channels, countries, extra_hotel_keys)
    keys = [date_key("date").alias("date"), "channelName", "subChannelName", "hotelCode", "brand"]
    keys += list(extra_fact_keys) + list(extra_hotel_keys or {})
    return aggregate(joined, keys, {m: m for m in measures})


def prepare_warehouse(facts: DataFrame, hotels: DataFrame, channels: DataFrame, sub_channels: DataFrame,
                      cfg: ReconcileConfig) -> DataFrame:
    """Right side: the warehouse report for the tenant and window, then labels and codes cleaned.

    Groups that cleaning makes equal stay separate rows, as the warehouse side is not regrouped.
    """
    report = warehouse_report(facts, hotels, channels, sub_channels, cfg.company_group_id, cfg.start, cfg.end,
                              cfg.warehouse_countries, measures=cfg.metrics)
    return clean_warehouse(report, cfg)


def clean_warehouse(report: DataFrame, cfg: ReconcileConfig, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean the labels and codes of a warehouse report; ``carry`` names columns passed through."""
    return report.select(
        *carry,
        "date",
        fold_case("channelName").alias("channelName"),
        canonical_label("subChannelName", cfg.label_rules).alias("subChannelName"),
        strip_chars("hotelCode", "-").alias("hotelCode"),
        "brand",
        *[F.col(m).cast(cfg.metric_type).alias(m) for m in cfg.metrics],
    )
