"""Jobs that start at the reporting service: compare each answered request, and read long ranges in slices.

Answers are stored under the job's folder before anything else happens, so that each request is sent
once, and so that a failed one can be read again alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinledger.config import ReconcileConfig
from twinledger.functions.dates import parse_date, stamp_for_path, stamp_for_summary
from twinledger.operators.aggregate import aggregate, regroup
from twinledger.operators.align import JOIN_KEYS, reconcile
from twinledger.operators.prepare import (FEED_KEYS, METRICS, WAREHOUSE_KEYS, clean_feed, clean_warehouse,
                                          join_report_dimensions)
from twinledger.plans.job import counts, verdict_columns
from twinledger.sources.commit_log import read_if_there
from twinledger.sources.payloads import REPORT_COLUMNS
from twinledger.sources.service import Transport, fetch, report_rows
from twinledger.sources.sinks import write_snapshot
from twinledger.sources.tables import Tables

ANSWERS = "request_id bigint, status string, http_status int, n_rows bigint"


def store_answers(requests: DataFrame, aliases: DataFrame, transport: Transport, base: str
                  ) -> tuple[DataFrame, DataFrame]:
    """Send all requests and store the answers under ``base``; returns their statuses and their rows.

    Requests with a usable answer there aren't sent again, so a second call retries the failed ones.
    """
    spark = requests.sparkSession
    answered = _stored(requests, f"{base}/answers", StructType.fromDDL(ANSWERS)).where("status = 'ok'")
    pending = requests.join(answered, "request_id", "left_anti")
    got = fetch(pending, aliases, transport).persist()
    rows = report_rows(got, aliases)
    # rows come first: an answer counts once its status is there, and then its rows are whole
    run = spark.range(1).select(F.expr("uuid()")).first()[0]
    rows.write.parquet(f"{base}/rows/run={run}")
    got.select("request_id", "status", "http_status", "n_rows").write.parquet(f"{base}/answers/run={run}")
    got.unpersist()
    statuses = _stored(requests, f"{base}/answers", StructType.fromDDL(ANSWERS + ", run string"))
    latest = statuses.groupBy("request_id").agg(F.max_by(
        F.struct("status", "http_status", "n_rows", "run"), F.struct(F.col("status") == "ok", "run")).alias("a")).select(
        "request_id", "a.*")
    found = _stored(requests, f"{base}/rows", StructType(rows.schema.fields + StructType.fromDDL("run string").fields))
    return latest.drop("run"), found.join(latest.where("status = 'ok'").select("request_id", "run"),
                                          ["request_id", "run"]).drop("run")


def _stored(like: DataFrame, path: str, schema: StructType) -> DataFrame:
    found = read_if_there(like.sparkSession, path, schema)
    return found if found is not None else like.sparkSession.createDataFrame([], schema)


def asked_hotels(requests: DataFrame, hotels: DataFrame) -> DataFrame:
    """The hotels that each request asks for, by ``request_id`` and ``hotelKey``.

    These are the hotels whose code, without hyphens, is in every list of its filters on hotel codes.
    Requests without such a filter ask for all hotels and are left out here.
    """
    lists = requests.select("request_id", F.posexplode(F.filter(
        "filters", lambda f: (f.field == "hotel_id") & (f.operation == "in"))).alias("list", "f"))
    codes = lists.select("request_id", "list", F.explode(F.split(F.translate("f.value", "-", ""), ",")).alias("code"))
    met = codes.groupBy("request_id", "code").agg(F.count_distinct("list").alias("lists"))
    needed = lists.groupBy("request_id").agg(F.count("*").alias("lists"))
    return met.join(needed, ["request_id", "lists"]).join(
        hotels.select("hotelKey", F.translate("hotelCode", "-", "").alias("code")).distinct(), "code").select(
        "request_id", "hotelKey")


def requested_warehouse(tables: Tables, requests: DataFrame, cfg: ReconcileConfig) -> DataFrame:
    """The warehouse side of every request, by ``request_id``: its tenant, its days and its hotels.

    Facts are summed once. They meet the requests by tenant, day and hotel, so overlapping requests
    each get their rows and no pair of unrelated rows is made.
    """
    windows = requests.select("request_id", F.col("site_company_group_id").alias("siteCompanyGroupId"), "filters",
                              parse_date("start_date").alias("start"), parse_date("end_date").alias("end")).where(
        "start <= end")
    first, last = windows.agg(F.min("start"), F.max("end")).first()
    facts = tables.hotel_facts.where(F.col("date").between(F.lit(first), F.lit(last)))
    sums = aggregate(facts, ["siteCompanyGroupId", "date", "hotelKey", "enterpriseChannelId", "enterpriseSubChannelId"],
                     {"bookings": "transactions", "roomNights": "roomNights", "revenue": "revenue"}, dtype=None)
    days = windows.withColumn("date", F.explode(F.sequence("start", "end"))).select(
        "request_id", "siteCompanyGroupId", "date",
        F.exists("filters", lambda f: (f.field == "hotel_id") & (f.operation == "in")).alias("chosen"))
    chosen = days.where("chosen").join(asked_hotels(requests, tables.hotels), "request_id").drop("chosen")
    everything = days.where(~F.coalesce("chosen", F.lit(False))).drop("chosen")
    met = sums.join(chosen, ["siteCompanyGroupId", "date", "hotelKey"]).unionByName(
        sums.join(everything, ["siteCompanyGroupId", "date"]))
    joined = join_report_dimensions(met, tables.hotels, tables.channels, tables.sub_channels, cfg.warehouse_countries)
    report = aggregate(joined, ["request_id", F.date_format("date", "yyyy-MM-dd").alias("date"), *WAREHOUSE_KEYS[1:]],
                       {m: m for m in METRICS})
    return clean_warehouse(report, cfg, carry=("request_id",))


def compare_requests(tables: Tables, requests: DataFrame, rows: DataFrame, cfg: ReconcileConfig) -> DataFrame:
    """The comparison of every given request in one plan, tagged with its ``request_id``.

    ``rows`` are the answers' rows. The service has applied the filters and dates of a request, so
    they are only cleaned and summed here. ``cfg`` gives the label rules, tolerance and countries.
    """
    left = regroup(clean_feed(rows, cfg, carry=("request_id",)), ["request_id", *FEED_KEYS], METRICS, cfg.metric_type)
    found = reconcile(left, requested_warehouse(tables, requests, cfg), keys=("request_id", *JOIN_KEYS),
                      tolerance=cfg.tolerance, dtype=cfg.metric_type)
    return found.select("request_id", *JOIN_KEYS, *[c for c in found.columns if c not in ("request_id", *JOIN_KEYS)])


def run_from_service(tables: Tables, requests: DataFrame, transport: Transport, cfg: ReconcileConfig,
                     run_ts: dt.datetime, base: str) -> DataFrame:
    """The whole job for many requests: ask the service, compare, write snapshot and summaries.

    Under ``base``, ``snapshots`` gets all comparison rows, ``summaries`` one for each answered
    request by status, and ``unanswered`` the status of the others, which aren't compared: a lost answer would
    look like mismatches. Returns the comparison.
    """
    statuses, rows = store_answers(requests, tables.field_aliases, transport, base)
    answered = requests.join(statuses.where("status = 'ok'").select("request_id"), "request_id")
    stamp = f"dt={stamp_for_path(run_ts)}"
    path = f"{base}/comparison/{stamp}"
    compared = compare_requests(tables, answered, rows, cfg)
    compared.write.mode("overwrite").parquet(path)
    stored = tables.spark.read.schema(compared.schema).parquet(path)
    location = write_snapshot(stored, f"{base}/snapshots", run_ts)
    per_request = stored.groupBy("request_id").agg(*counts(stored))
    answered.join(per_request, "request_id", "left").fillna(0, ["num_records", "num_mismatches"]).select(
        "request_id", F.lit(stamp_for_summary(run_ts)).alias("executetime"), "site_id", "site_company_group_id",
        F.col("start_date").alias("start_date_compare"), F.col("end_date").alias("end_date_compare"),
        "num_records", "num_mismatches", *verdict_columns(), F.lit(location).alias("location")).write.mode(
        "overwrite").partitionBy("status").json(f"{base}/summaries/{stamp}")
    requests.select("request_id", "site_id", "publisher").join(
        statuses.where("status <> 'ok'"), "request_id").write.mode("overwrite").json(
        f"{base}/unanswered/{stamp}")
    return stored


def _covering(slices: DataFrame, key: list[str | Column], start: str, end: str) -> DataFrame:
    """One row for each day that a slice covers."""
    return slices.where(F.col(start) <= F.col(end)).select(*key, F.explode(F.sequence(start, end)).alias("day"))


def read_ranges(requests: DataFrame, statuses: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Put slices of the same report together so that each day comes from one of them.

    Requests that only differ in their dates are slices of one range, named by the smallest
    ``request_id``. Of the answered slices that cover a day, the one that starts last serves it, ties
    go to the largest ``request_id``. Returns the rows, and the days that no answered slice covers.
    """
    same = F.to_json(F.struct("site_id", "publisher", "fields", "dimensions", "filters"), {"ignoreNullFields": "false"})
    slices = requests.select("request_id", same.alias("report"), parse_date("start_date").alias("start"),
                             parse_date("end_date").alias("end"))
    ranges = slices.groupBy("report").agg(F.min("request_id").alias("range_id"))
    slices = slices.join(ranges, "report").join(statuses.select("request_id", "status"), "request_id", "left")
    days = _covering(slices, ["range_id", "request_id", "start", "status"], "start", "end")
    serving = days.groupBy("range_id", "day").agg(F.max(F.when(
        F.col("status") == "ok", F.struct("start", "request_id"))).alias("by"))
    served = serving.where("by is not null").select("range_id", "by.request_id", F.date_format(
        "day", "yyyy-MM-dd").alias("report_date"))
    return (rows.join(served, ["request_id", "report_date"]).select(
        "range_id", "request_id", "row_index", "site_id", "publisher", *REPORT_COLUMNS),
        serving.where("by is null").select("range_id", "day"))


def read_sliced(requests: DataFrame, aliases: DataFrame, transport: Transport, base: str) -> DataFrame:
    """Read every range from the service slice by slice; days that are missing are listed in ``base``/missing."""
    found, missing = read_ranges(requests, *store_answers(requests, aliases, transport, base))
    missing.write.mode("overwrite").json(f"{base}/missing")
    return found
