"""Jobs that stop part-way and go on, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from twinledger import catalog
from twinledger.operators.learning import anomaly_scores
from twinledger.operators.quality import duplicate_rows
from twinledger.sources.tables import SCHEMAS, Tables, table_path


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def facts(spark, *days):
    """One made-up fact per (day, load day)."""
    values = [(dt.date(2024, 1, d), 1, 2, 3, 71, "own", 2, 3, 10, 10, dt.datetime(2024, 1, load)) for d, load in days]
    names = ["date", "hotelKey", "enterpriseChannelId", "enterpriseSubChannelId", "siteCompanyGroupId",
             "fundingSource", "transactions", "roomNights", "revenue", "consumedRevenue", "loadedAt"]
    schema = SCHEMAS["hotel_facts"]
    df = spark.createDataFrame(values, names)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@pytest.mark.parametrize("job", [catalog.streaming_on_time_totals, catalog.streaming_fact_totals])
def test_streamed_totals_ignore_order_and_survive_a_stop(spark, scratch, job):
    arrived, whole, output = f"{scratch}/arrived", f"{scratch}/whole", f"{scratch}/out"
    batches = [((25, 26), (25, 25)), ((1, 2), (1, 20)), ((12, 13), (25, 26))]
    for batch in batches:
        facts(spark, *batch).coalesce(1).write.mode("append").parquet(table_path(arrived, "hotel_facts"))
        found = job(spark, arrived, output)
    facts(spark, *[x for b in batches for x in b]).write.parquet(table_path(whole, "hotel_facts"))
    assert rows_of(found) == rows_of(job(spark, whole))
    assert rows_of(job(spark, arrived, output)) == rows_of(found)
    if job is catalog.streaming_on_time_totals:
        assert {r.date.day: (r.n_facts, r.n_dropped) for r in found.collect()} == {
            25: (3, 0), 1: (1, 1), 12: (1, 0)}


def write_facts(spark, folder, loads):
    """Tables made up for a test: one fact of 2024-01-01 for each load day in ``loads``, each of another hotel."""
    tables = {"hotel_facts": facts(spark, *[(1, load) for load in loads]).withColumn(
                  "hotelKey", F.dayofmonth("loadedAt").cast("bigint"))}
    rows = {"hotels": [(load, f"H{load}", "made up", "USA", "{}", 71) for load in loads],
            "channels": [(2, "Meta", 71)], "sub_channels": [(3, "Generic", 2)], "feed_rows": []}
    for name, values in rows.items():
        tables[name] = spark.createDataFrame(values, SCHEMAS[name])
    for name, df in tables.items():
        df.coalesce(1).write.parquet(table_path(folder, name))


def test_upsert_writes_only_what_an_arrival_day_changes(spark, scratch):
    write_facts(spark, f"{scratch}/in", range(2, 10))
    found = catalog.comparison_upsert(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(r.hotelCode for r in found.collect()) == [f"H{load}" for load in range(2, 10)]
    assert spark.read.parquet(f"{scratch}/out/staged").count() == 8


def test_a_backlog_of_load_days_shares_its_files(spark, scratch):
    write_facts(spark, f"{scratch}/in", range(2, 10))
    assert catalog.warehouse_daily_merge(spark, f"{scratch}/in", f"{scratch}/out").count() == 8
    assert 0 < len(glob.glob(f"{scratch}/out/*/run=days-*/**/*.parquet", recursive=True)) < 8


def arriving(rows, time_col, *, evening):
    """The rows that arrived from 2024-03-04 on until noon of the next day, or until its end."""
    until = "2024-03-06" if evening else "2024-03-05 12:00:00"
    return rows.where((F.col(time_col) >= F.lit("2024-03-04").cast("timestamp_ntz"))
                      & (F.col(time_col) < F.lit(until).cast("timestamp_ntz")))


@pytest.mark.parametrize("job", [catalog.warehouse_daily_merge, catalog.feed_daily_merge, catalog.comparison_upsert])
def test_rows_that_arrive_later_on_a_committed_day_count(spark, small_dir, scratch, job):
    tables, found = Tables(spark, small_dir), None
    for evening in (False, True):
        folder = f"{scratch}/evening-{evening}"
        for name in ("hotels", "channels", "sub_channels"):
            getattr(tables, name).write.parquet(table_path(folder, name))
        for name, time_col in (("hotel_facts", "loadedAt"), ("feed_rows", "fetched_at")):
            rows = getattr(tables, name)
            # some loads of the day are moved to its evening
            moved = (F.to_date(time_col) == "2024-03-05") & (F.hash(*rows.columns) % 2 == 0)
            late = F.when(moved, F.lit("2024-03-05 20:15:30.25").cast("timestamp_ntz")).otherwise(F.col(time_col))
            arriving(rows.withColumn(time_col, late), time_col, evening=evening).write.parquet(table_path(folder, name))
        before, found = found, rows_of(job(spark, folder, f"{scratch}/out"))
    assert found == rows_of(job(spark, folder)) != before


def test_anomaly_score_ranks_the_unusual_gap_first(spark):
    # made-up hotels: A is off by 500 every day, B by 100 on a single day
    days = [(h, f"2024-01-{d:02}", "META", gap, int(gap > 0)) for d in range(1, 31)
            for h, gap in (("A", 500.0), ("B", 100.0 if d == 9 else 0.0))]
    df = spark.createDataFrame(days, "hotelCode string, date string, channelName string, revenue_diff double, hasDiff int")
    first, second = anomaly_scores(df).limit(2).collect()
    assert (first.hotelCode, first.date, second.hotelCode) == ("B", "2024-01-09", "A")
    assert first.score > 5 > second.score


def test_only_rows_with_a_repeated_hash_are_grouped_whole(spark, capsys):
    # made-up rows; the hash of a row with nulls does not tell which column is null
    rows = [("a", None, 1), ("a", None, 1), (None, "a", 1), ("b", "c", 2), (None, None, None), (None, None, None)]
    found = duplicate_rows(spark.createDataFrame(rows, "x string, y string, n int"))
    assert rows_of(found) == Counter([("a", None, 1, 2), (None, None, None, 2)])
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out
