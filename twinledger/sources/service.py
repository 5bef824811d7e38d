"""Reports read from the reporting service.

A request names measures, dimensions, filters and a date range. It is sent as JSON, in the publisher's
own field names, to a path made of site and publisher. A *transport* takes a table of requests to the
answers: ``http_transport`` asks the live service from the executors, ``recorded_transport`` looks
requests up in a table of recorded exchanges.
"""

from __future__ import annotations

import base64
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.plans.specs import source_names
from twinledger.sources.payloads import REPORT_COLUMNS, classify, decode, with_caller_headers

#: From a table with ``request_id``, ``path`` and ``request_body`` to ``request_id``, ``http_status`` and ``body``.
Transport = Callable[[DataFrame], DataFrame]

REQUEST = ("fields array<string>, dimensions array<string>, filters array<struct<field string, operation string, "
           "value string, or_group string>>, start_date string, end_date string")
NO_ANSWER = "no_answer"


def messages(requests: DataFrame, aliases: DataFrame) -> DataFrame:
    """The path and JSON body that each request is sent with."""
    named = source_names(requests, aliases, ("request_id", "site_id", "publisher", "start_date", "end_date"))
    return named.select(
        "request_id", F.format_string("/api/reporting/%d/%s", "site_id", "publisher").alias("path"),
        F.to_json(F.struct("fields", "dimensions", "filters", "start_date", "end_date")).alias("request_body"))


def _same_request(body: str) -> Column:
    """A request's JSON without regard to white space and the order of its members."""
    return F.to_json(F.from_json(body, REQUEST))


def recorded_transport(exchanges: DataFrame) -> Transport:
    """Answer from recorded exchanges; of several answers the last usable one counts, else the last one.

    A request that was never recorded gets no row.
    """
    def answers(sent: DataFrame) -> DataFrame:
        kept = classify(exchanges.withColumnRenamed("response_body", "body")).select(
            "path", _same_request("request_body").alias("request"), "http_status", "body",
            F.struct(F.col("status") == "ok", "exchange_id").alias("order"))
        # the order is settled before any body is moved
        best = kept.groupBy("path", "request").agg(F.max("order").alias("order"))
        asked = sent.select("request_id", "path", _same_request("request_body").alias("request"))
        return asked.join(best, ["path", "request"]).join(kept.drop("path", "request"), "order").select(
            "request_id", "http_status", "body")
    return answers


def post(url: str, body: str, headers: dict[str, str], timeout: float = 300) -> tuple[int, str]:
    """POST a text; returns the status and the text of the answer, also for errors."""
    request = urllib.request.Request(url, body.encode(), headers, method="POST")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as answer:
            return answer.status, answer.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")


def http_transport(base_url: str, user: str, password: str, parallel: int = 5,
                   send: Callable[[str, str, dict[str, str]], tuple[int, str]] = post) -> Transport:
    """Ask the live service with basic authentication, in at most ``parallel`` tasks at a time.

    The answers have to be stored before they are used more than once, or they are asked for again.
    """
    token = base64.b64encode(f"{user}:{password}".encode()).decode()
    headers = {"Authorization": f"Basic {token}", "Content-Type": "application/json"}

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                status, body = send(base_url.rstrip("/") + request["path"], request["request_body"], headers)
                yield pa.RecordBatch.from_pylist(
                    [{"request_id": request["request_id"], "http_status": status, "body": body}],
                    pa.schema([("request_id", pa.int64()), ("http_status", pa.int32()), ("body", pa.string())]))

    return lambda sent: sent.repartition(parallel, "request_id").mapInArrow(
        fetched, "request_id long, http_status int, body string")


def fetch(requests: DataFrame, aliases: DataFrame, transport: Transport) -> DataFrame:
    """The answer to every request: ``request_id``, ``http_status``, ``status``, ``n_rows`` and its parsed parts.

    ``status`` is that of a stored response, or ``no_answer``.
    """
    answered = classify(transport(messages(requests, aliases))).drop("body")
    return requests.select("request_id", "site_id", "publisher").join(answered, "request_id", "left").withColumn(
        "status", F.coalesce("status", F.lit(NO_ANSWER)))


def report_rows(answers: DataFrame, aliases: DataFrame) -> DataFrame:
    """The rows of all usable answers under the caller's field names."""
    named = with_caller_headers(answers.where("status = 'ok'").withColumnRenamed("request_id", "response_id"), aliases)
    return decode(named).withColumnRenamed("response_id", "request_id")


def read_reports(requests: DataFrame, aliases: DataFrame, transport: Transport) -> DataFrame:
    """Every request with its rows, or with one row that only has its status if it has none."""
    answers = fetch(requests, aliases, transport)
    rows = report_rows(answers, aliases).withColumn("status", F.lit("ok"))
    without = answers.where("status <> 'ok' or n_rows = 0").select("request_id", "site_id", "publisher", "status")
    return rows.unionByName(without, allowMissingColumns=True).select(
        "request_id", "site_id", "publisher", "status", "row_index", *REPORT_COLUMNS)
