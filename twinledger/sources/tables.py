"""Declared schemas of the input tables and readers for them.

Tables are read with their schema declared, so no inference pass runs and a changed upstream
type fails loudly instead of flowing into the comparison.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, DateType, DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY = DecimalType(18, 4)


def schema_of(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HOTELS = schema_of(("hotelKey", LongType()), ("hotelCode", StringType()), ("hotelName", StringType()),
                   ("countryCode", StringType()), ("hotelAttributes", StringType()),
                   ("siteCompanyGroupId", LongType()))
CHANNELS = schema_of(("enterpriseChannelId", LongType()), ("channelName", StringType()),
                     ("siteCompanyGroupId", LongType()))
SUB_CHANNELS = schema_of(("enterpriseSubChannelId", LongType()), ("subChannelName", StringType()),
                         ("enterpriseChannelId", LongType()))
HOTEL_FACTS = schema_of(("date", DateType()), ("hotelKey", LongType()), ("enterpriseChannelId", LongType()),
                        ("enterpriseSubChannelId", LongType()), ("siteCompanyGroupId", LongType()),
                        ("fundingSource", StringType()), ("transactions", LongType()), ("roomNights", LongType()),
                        ("revenue", MONEY), ("consumedRevenue", MONEY), ("loadedAt", TimestampNTZType()))
FEED_ROWS = schema_of(("site_id", LongType()), ("publisher", StringType()), ("report_date", StringType()),
                      ("hotel_id", StringType()), ("hotel_chain", StringType()), ("hotel_country", StringType()),
                      ("channel", StringType()), ("placement", StringType()), ("sub_placement", StringType()),
                      ("transactions", StringType()), ("profit", StringType()), ("custom_decimal_4", StringType()),
                      ("custom_integer_3", StringType()), ("fetched_at", TimestampNTZType()))
REPORT_RESPONSES = schema_of(("response_id", LongType()), ("site_id", LongType()), ("publisher", StringType()),
                             ("slice_start", DateType()), ("slice_end", DateType()), ("http_status", IntegerType()),
                             ("body", StringType()), ("fetched_at", TimestampNTZType()))
FIELD_ALIASES = schema_of(("publisher", StringType()), ("caller_name", StringType()), ("source_name", StringType()))
FILTER = StructType([StructField("field", StringType()), StructField("operation", StringType()),
                     StructField("value", StringType()), StructField("or_group", StringType())])
REPORT_SPECS = schema_of(("spec_id", LongType()), ("site_id", LongType()), ("site_company_group_id", LongType()),
                         ("publisher", StringType()), ("fields", ArrayType(StringType())),
                         ("dimensions", ArrayType(StringType())), ("filters", ArrayType(FILTER)),
                         ("start_date", StringType()), ("end_date", StringType()))

REPORT_REQUESTS = StructType([StructField("request_id", LongType()), *REPORT_SPECS.fields[1:]])
REPORT_EXCHANGES = schema_of(("exchange_id", LongType()), ("path", StringType()), ("request_body", StringType()),
                             ("http_status", IntegerType()), ("response_body", StringType()))

SCHEMAS: dict[str, StructType] = {
    "hotels": HOTELS,
    "channels": CHANNELS,
    "sub_channels": SUB_CHANNELS,
    "hotel_facts": HOTEL_FACTS,
    "feed_rows": FEED_ROWS,
    "report_responses": REPORT_RESPONSES,
    "field_aliases": FIELD_ALIASES,
    "report_specs": REPORT_SPECS,
    "report_requests": REPORT_REQUESTS,
    "report_exchanges": REPORT_EXCHANGES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read one table as a stream of its files, with its declared schema.

    A backlog is taken up in batches of at most ``max_files_per_trigger`` files.

    A table stored as a folder of parquet files streams file by file; a table stored as a single
    file streams from its parent folder filtered to that file name.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.startswith("file:") or "://" not in path:
        local = path[5:] if path.startswith("file:") else path
        if os.path.isfile(local):
            return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


class Tables:
    """The tables of one dataset folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
