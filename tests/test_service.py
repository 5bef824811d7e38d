"""The reporting service: requests, recorded and live answers, and the jobs that start there."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pandas as pd
import pytest

from twinledger import catalog
from twinledger.operators.filters import Filter
from twinledger.plans.service import read_ranges, store_answers
from twinledger.sources.service import http_transport, read_reports, recorded_transport
from twinledger.sources.tables import REPORT_EXCHANGES, REPORT_REQUESTS

DIMENSIONS = ["placement", "report_date"]


def request(number, start="2024-01-01", end="2024-01-07", hotels="AB-1"):
    """A made-up request."""
    return (number, 1, 71, "p", ["profit"], DIMENSIONS, [("hotel_id", "in", hotels, "AND")], start, end)


def sent(asked, **layout):
    """The JSON that a request is sent with, in any layout, under the publisher's names."""
    filters = [dict(zip(("field", "operation", "value", "or_group"), f)) for f in asked[6]]
    return json.dumps({"end_date": asked[8], "start_date": asked[7], "filters": filters,
                       "dimensions": ["slot", "report_date"], "fields": asked[4]}, **layout)


def answer(*rows):
    return json.dumps({"headers": ["slot", "report_date", "profit"], "pretty_headers": {}, "data": rows})


@pytest.fixture()
def aliases(spark):
    return spark.createDataFrame([("p", "placement", "slot"), ("p", "placement", "slot")],
                                 "publisher string, caller_name string, source_name string")


def exchanges(spark, *rows):
    return spark.createDataFrame([(k, "/api/reporting/1/p", *r) for k, r in enumerate(rows)], REPORT_EXCHANGES)


def test_every_request_gets_rows_or_a_status(spark, aliases):
    asked = [request(k, end=f"2024-01-{k + 10}") for k in range(6)]
    recorded = exchanges(
        spark, (sent(asked[0]), 503, "late"), (sent(asked[0], indent=2), 200, answer(["Meta", "2024-01-01", "1.50"])),
        (sent(asked[0]), 500, "down"), (sent(asked[1]), 200, "{}"), (sent(asked[2]), 200, answer()),
        (sent(asked[3]), 404, "no"), (sent(asked[4]), 200, answer(["a", "b", 1.25], ["c", "d", None]).replace("1.25", "1.250")))
    found = read_reports(spark.createDataFrame(asked, REPORT_REQUESTS), aliases, recorded_transport(recorded))
    assert sorted((r.request_id, r.status, r.row_index, r.placement, r.profit) for r in found.where(
        "row_index is not null").collect()) == [
        (0, "ok", 0, "Meta", "1.50"), (4, "ok", 0, "a", "1.250"), (4, "ok", 1, "c", None)]
    assert {r.request_id: r.status for r in found.where("row_index is null").collect()} == {
        1: "no_headers", 2: "ok", 3: "http_error", 5: "no_answer"}


def test_live_requests_carry_path_body_and_credentials(spark, aliases):
    def send(url, body, headers):
        # stands in for the service: it answers with what it was asked
        user = base64.b64decode(headers["Authorization"].split()[1]).decode()
        return 200, answer([url, json.loads(body)["dimensions"][0], user])

    found = read_reports(spark.createDataFrame([request(3)], REPORT_REQUESTS), aliases,
                         http_transport("http://reports.example/", "me", "made-up", send=send)).first()
    assert (found.placement, found.report_date, found.profit) == (
        "http://reports.example/api/reporting/1/p", "slot", "me:made-up")


def test_only_failed_requests_are_sent_again(spark, aliases, scratch):
    asked = [request(k, end=f"2024-01-{k + 10}") for k in range(2)]
    requests, good = spark.createDataFrame(asked, REPORT_REQUESTS), answer(["x", "2024-01-02", "1"])
    first = recorded_transport(exchanges(spark, (sent(asked[0]), 200, good), (sent(asked[1]), 503, "")))
    statuses, rows = store_answers(requests, aliases, first, scratch)
    assert {r.request_id: r.status for r in statuses.collect()} == {0: "ok", 1: "http_error"} and rows.count() == 1
    # the first request would now fail, but is not sent
    second = recorded_transport(exchanges(spark, (sent(asked[0]), 503, ""), (sent(asked[1]), 200, good)))
    statuses, rows = store_answers(requests, aliases, second, scratch)
    assert {r.request_id: r.status for r in statuses.collect()} == {0: "ok", 1: "ok"} and rows.count() == 2


def test_each_day_comes_from_one_slice(spark):
    requests = spark.createDataFrame(
        [request(1, "2024-01-01", "2024-01-04"), request(2, "2024-01-03", "2024-01-06"),
         request(3, "2024-01-03", "2024-01-05"), request(4, "2024-01-05", "2024-01-08"),
         request(9, "2024-01-01", "2024-01-01", hotels="CD2")], REPORT_REQUESTS)
    statuses = spark.createDataFrame([(k, "ok" if k != 4 else "http_error") for k in (1, 2, 3, 4)],
                                     "request_id bigint, status string")
    names = ["request_id", "row_index", "site_id", "publisher", *catalog.payloads.REPORT_COLUMNS]
    schema = ", ".join(f"{n} {'bigint' if k in (0, 2) else 'int' if k == 1 else 'string'}" for k, n in enumerate(names))
    rows = [(k, d, 1, "p", None, None, f"2024-01-0{d}", *[None] * 7) for k in (1, 2, 3) for d in range(1, 9)]
    found, missing = read_ranges(requests, statuses, spark.createDataFrame(rows, schema))
    assert sorted((r.range_id, r.request_id, r.report_date[-1]) for r in found.collect()) == [
        (1, 1, "1"), (1, 1, "2"), (1, 2, "6"), (1, 3, "3"), (1, 3, "4"), (1, 3, "5")]
    assert sorted((r.range_id, r.day.day) for r in missing.collect()) == [(1, 7), (1, 8), (9, 1)]


def test_ranges_lose_no_day_that_was_answered(spark, medium_dir, scratch):
    found = catalog.report_range_fetch(spark, medium_dir, scratch).toPandas()
    rows = catalog.report_http_fetch(spark, medium_dir).where("row_index is not null").toPandas()
    assert not found.duplicated(["request_id", "row_index"]).any()
    merged = found.merge(rows, on=["request_id", "row_index"])
    assert len(merged) == len(found) and merged.profit_x.equals(merged.profit_y)
    days = pd.to_datetime(found.report_date)
    assert found.groupby(["range_id", days]).request_id.nunique().max() == 1
