"""Star join of the warehouse fact to its hotel, channel and sub-channel dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed-size dimensions are broadcast when a count proves them below this many rows; larger
# ones are left to the planner, which broadcasts by estimated size or shuffles.
SMALL_DIMENSION_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = SMALL_DIMENSION_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after a bounded count shows it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def hotel_dimension(hotels: DataFrame, *columns: str) -> DataFrame:
    """One row per hotel: identical repeated rows (dirty reads) count once."""
    cols = ("hotelKey",) + tuple(c for c in columns if c != "hotelKey")
    return hotels.select(*cols).distinct()


def channel_dimension(channels: DataFrame, *columns: str) -> DataFrame:
    cols = ("enterpriseChannelId",) + tuple(c for c in columns if c != "enterpriseChannelId")
    return bounded_broadcast(channels.select(*cols).distinct())


def sub_channel_dimension(sub_channels: DataFrame, *columns: str) -> DataFrame:
    cols = ("enterpriseSubChannelId",) + tuple(c for c in columns if c != "enterpriseSubChannelId")
    return bounded_broadcast(sub_channels.select(*cols).distinct())


def star_join(facts: DataFrame, hotels: DataFrame, channels: DataFrame, sub_channels: DataFrame) -> DataFrame:
    """Inner-join facts to their three dimensions on surrogate keys.

    Facts without a dimension row vanish.  Sub-channel ownership and the dimension's tenant are not
    checked, as in the warehouse's own report query.  Dimensions are deduplicated first so a
    repeated dimension row cannot multiply facts.
    """
    return (
        facts.join(hotel_dimension(hotels, "hotelCode", "countryCode", "hotelAttributes"), "hotelKey")
        .join(channel_dimension(channels, "channelName"), "enterpriseChannelId")
        .join(sub_channel_dimension(sub_channels, "subChannelName"), "enterpriseSubChannelId")
    )
