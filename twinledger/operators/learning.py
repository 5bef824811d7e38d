"""Learned checks: which gaps are unusual, and which brand spellings mean the same brand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.functions.json_attrs import json_scalar
from twinledger.operators.star import bounded_broadcast, hotel_dimension


def anomaly_scores(comparison: DataFrame) -> DataFrame:
    """Score each flagged hotel-day by how far its revenue gap exceeds the normal gap.

    The normal gap is the mean size of a hotel's gaps on its other days, those without a gap included,
    and the channel's mean counts as one more day. So a hotel that is always off scores about 1, one
    that never was scores high, and one without history is measured against its channel.
    """
    size = F.abs("gap")
    per_day = comparison.groupBy("hotelCode", "date", "channelName").agg(
        F.sum(F.col("revenue_diff").cast("double")).alias("gap"), F.max("hasDiff").alias("flagged"))
    hotels = per_day.groupBy("hotelCode", "channelName").agg(F.sum(size).alias("total"), F.count("*").alias("days"))
    channels = bounded_broadcast(hotels.groupBy("channelName").agg(
        (F.sum("total") / F.sum("days")).alias("channel_normal_gap")))
    normal = (F.greatest(F.col("total") - size, F.lit(0.0)) + F.col("channel_normal_gap")) / F.col("days")
    return (per_day.where("flagged = 1").join(hotels, ["hotelCode", "channelName"]).join(channels, "channelName")
            .select("hotelCode", "date", "channelName", F.col("gap").alias("revenue_gap"),
                    normal.alias("hotel_normal_gap"), "channel_normal_gap",
                    (size / F.greatest(normal, F.lit(0.01))).alias("score"))
            .orderBy(F.col("score").desc(), "hotelCode", "date", "channelName"))


def brand_spelling_map(feed_rows: DataFrame, hotels: DataFrame) -> DataFrame:
    """Propose, for each feed brand spelling, the warehouse brand it denotes.

    Evidence comes from hotels both sides know: a feed row's hotel code (hyphens removed) meets
    the warehouse hotel with that code, whose brand attribute is the candidate.  Counts are
    aggregated per (spelling, candidate) pair, so a popular brand adds rows to one small group
    rather than to one task.  A spelling maps to its most frequent candidate; ``share`` is the
    part of the spelling's evidence that this candidate holds.  Ties go to the last brand by name.
    """
    dim = hotel_dimension(hotels, "hotelCode", "hotelAttributes").select(
        F.translate("hotelCode", "-", "").alias("code"),
        json_scalar("hotelAttributes", "$.enterprise.brand").alias("warehouse_brand")).where(
        F.col("warehouse_brand") != "").distinct()
    spelled = feed_rows.where(F.col("hotel_chain").isNotNull()).groupBy(
        F.translate("hotel_id", "-", "").alias("code"), F.col("hotel_chain").alias("feed_brand")).count()
    pairs = spelled.join(dim, "code").groupBy("feed_brand", "warehouse_brand").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_hotels"))
    totals = pairs.groupBy("feed_brand").agg(F.sum("n_rows").alias("spelling_rows"))
    best = pairs.groupBy("feed_brand").agg(F.max_by(F.struct("warehouse_brand", "n_rows", "n_hotels"),
                                                    F.struct("n_rows", "warehouse_brand")).alias("b"))
    return best.join(totals, "feed_brand").select(
        "feed_brand", F.col("b.warehouse_brand").alias("warehouse_brand"), F.col("b.n_hotels").alias("n_hotels"),
        F.col("b.n_rows").alias("n_rows"), (F.col("b.n_rows") / F.col("spelling_rows")).alias("share"),
        (F.col("feed_brand") != F.col("b.warehouse_brand")).alias("is_variant"))
