"""Jobs whose results are checked by laws, brute force or round trips instead of reference SQL."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os
from collections import Counter

from pyspark.sql import functions as F

from twinledger import catalog
from twinledger.sources.tables import Tables


def test_audit_sample_is_a_reproducible_subset(spark, medium_dir):
    comp = Counter(tuple(r) for r in catalog.reconcile_comparison(spark, medium_dir).collect())
    first = Counter(tuple(r) for r in catalog.comparison_audit_sample(spark, medium_dir).collect())
    again = Counter(tuple(r) for r in catalog.comparison_audit_sample(spark, medium_dir).collect())
    assert first == again
    assert not (first - comp)
    n = sum(comp.values())
    assert abs(sum(first.values()) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_gap_quantiles_within_rank_tolerance(spark, medium_dir):
    values = sorted(abs(r.revenue_diff) for r in catalog.reconcile_mismatches(spark, medium_dir).collect())
    n = len(values)
    for row in catalog.approx_revenue_gap_quantiles(spark, medium_dir).collect():
        target = math.ceil(row.quantile * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters_match_brute_force(spark, medium_dir):
    facts = Tables(spark, medium_dir).hotel_facts
    total = facts.count()
    counts = {r.hotelKey: r["count"] for r in facts.groupBy("hotelKey").count().collect()}
    got = {r.hotelKey: r.est_rows for r in catalog.heavy_hitter_hotels(spark, medium_dir).collect()}
    for key, c in counts.items():
        if c >= 0.01 * total:
            assert key in got
        if c < 0.005 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * total


def test_approx_distinct_hotels_within_five_percent(spark, medium_dir):
    left = catalog.feed_prepared(spark, medium_dir)
    exact = {r.date: r.n for r in left.groupBy("date").agg(F.count_distinct("hotelCode").alias("n")).collect()}
    approx = {r.date: r.n_hotels for r in catalog.approx_distinct_hotels_per_day(spark, medium_dir)
              .where("side = 'left'").collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_snapshot_reads_back_to_the_comparison(spark, medium_dir):
    comp = catalog.reconcile_comparison(spark, medium_dir)
    as_text = comp.select([F.coalesce(F.col(c).cast("string"), F.lit(None)).alias(c) for c in comp.columns])
    expected = Counter(tuple("" if v is None else v for v in r) for r in as_text.collect())
    back = Counter(tuple("" if v is None else v for v in r)
                   for r in catalog.reconcile_snapshot_csv(spark, medium_dir).collect())
    assert back == expected


def test_streaming_ingest_lands_what_batch_ingest_lands(spark, medium_dir):
    batch = Counter(tuple(r) for r in catalog.payload_ingest(spark, medium_dir).collect())
    stream = Counter(tuple(r) for r in catalog.streaming_payload_ingest(spark, medium_dir).collect())
    assert batch == stream
    assert all(n == 1 for n in batch.values())


def test_flagship_plan_has_no_python_and_pushes_date_filter(spark, medium_dir):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        catalog.reconcile_comparison(spark, medium_dir).explain("formatted")
    plan = buffer.getvalue()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "GreaterThanOrEqual(date,2024-03-02)" in plan
    assert "GreaterThanOrEqual(report_date,2024-03-02)" in plan
