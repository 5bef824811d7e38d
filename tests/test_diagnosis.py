"""Near keys, causes and segments against plain searches; messages of the nightly job."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from twinledger import catalog
from twinledger.operators.align import JOIN_KEYS
from twinledger.sources.tables import SCHEMAS, table_path

COMPARISON = ("hotelCode string, date string, channelName string, subChannelName string, "
              + ", ".join(f"brand{s} string, " + ", ".join(f"{m}{s} decimal(18,4)" for m in ("bookings", "roomNights", "revenue"))
                          for s in ("_left", "_right")) + ", revenue_diff decimal(18,4), hasDiff int")


def compared(key, left=None, right=None):
    """A made-up comparison row from (bookings, room nights, revenue) of each side."""
    sides = [(*("b",) * bool(x), *[Decimal(str(v)) for v in x]) if x else (None, *[Decimal(0)] * 3) for x in (left, right)]
    gap = sides[0][3] - sides[1][3]
    return (*key, *sides[0], *sides[1], gap, int(abs(gap) >= Decimal("0.01")))


def near(rows):
    found = defaultdict(lambda: [0, Decimal(0)])
    lefts = [r for r in rows if r[8] is None and r[7]]
    for a in lefts:
        for b in (r for r in rows if r[4] is None):
            apart = [k for k in range(4) if a[k] != b[k]]
            if len(apart) == 1 and all(abs(a[5 + m] - b[9 + m]) < Decimal("0.01") for m in range(3)):
                hit = found[JOIN_KEYS[apart[0]], a[apart[0]], b[apart[0]]]
                hit[0], hit[1] = hit[0] + 1, hit[1] + a[7]
    return {k: tuple(v) for k, v in found.items()}


def test_segments_equal_a_search_through_all(spark, medium_dir):
    rows = catalog.reconcile_comparison(spark, medium_dir).select(*JOIN_KEYS, "hasDiff", "revenue_diff").collect()
    sums = defaultdict(lambda: [0, 0, Decimal(0)])
    for r in rows:
        for n in range(1, 5):
            for c in combinations(range(4), n):
                s = sums[tuple((k, r[k]) for k in c)]
                s[0], s[1], s[2] = s[0] + 1, s[1] + r.hasDiff, s[2] + r.revenue_diff
    bad = {k for k, (n, m, _) in sums.items() if n >= 20 and 2 * m >= n}
    expected = {k: tuple(sums[k]) for k in bad
                if not any(c in bad for n in range(1, len(k)) for c in combinations(k, n))}
    found = {tuple((k, r[k]) for k in range(4) if r[k] is not None): tuple(r)[4:]
             for r in catalog.mismatch_segments(spark, medium_dir).collect()}
    assert found == expected and found


@pytest.fixture()
def small_tables(spark, scratch):
    """Made-up hotels, one for each cause: H1 one-sided, H2 feed only, H3 split brands, H4 loaded twice,
    H5 unreadable, H6 another amount, H7 loaded twice and unreadable, H8 equal."""
    day = dt.date(2024, 3, 10)

    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(scratch, name))

    def feed(hotel, profit="10.00", brand="b", bookings="1", nights="1"):
        return (4101, "direct", str(day), hotel, brand, "US", "Main", "Meta", "Generic", bookings, profit, "1", nights,
                dt.datetime(2024, 3, 11))

    def fact(key, revenue=10):
        return (day, key, 1, 1, 71, None, 1, 1, Decimal(revenue), Decimal(1), dt.datetime(2024, 3, 11))

    write("hotels", [(k, f"H{k}", "x", "USA", '{"enterprise": {"brand": "b"}}', 71) for k in range(1, 9)])
    write("channels", [(1, "Meta", 71)])
    write("sub_channels", [(1, "Generic", 1)])
    write("feed_rows", [feed("H2"), feed("H3", "4.00"), feed("H3", "6.00", "c", "0", "0"), feed("H4"), feed("H4"), feed("H5", "n/a"),
                        feed("H6", "11.00"), feed("H7", "n/a"), feed("H7", "10.00"), feed("H7", "10.00"), feed("H8")])
    write("hotel_facts", [fact(1), fact(3), fact(4), fact(5), fact(6), fact(7), fact(8)])
    return scratch


def test_one_key_for_each_cause(spark, small_tables):
    found = {r.hotelCode: r.cause for r in catalog.mismatch_causes(spark, small_tables).collect()}
    assert found == {"H1": "warehouse_only", "H2": "feed_only", "H3": "fan_out", "H4": "repeated_rows", "H5": "unreadable",
                     "H6": "amount", "H7": "unreadable"}


def test_causes_cover_every_mismatching_key(spark, medium_dir):
    found = catalog.mismatch_causes(spark, medium_dir).collect()
    keys = {tuple(r) for r in catalog.reconcile_mismatches(spark, medium_dir).select(*JOIN_KEYS).collect()}
    assert {tuple(r)[:4] for r in found} == keys and len(found) == len(keys)
    assert {"warehouse_only", "feed_only", "fan_out", "repeated_rows", "amount"} <= {r.cause for r in found}


def test_a_fourth_metric_changes_nothing_else(spark, medium_dir):
    three, four = catalog.reconcile_comparison(spark, medium_dir), catalog.reconcile_chosen_metrics(spark, medium_dir)
    shared = [c for c in three.columns if c != "hasDiff"]
    assert Counter(map(tuple, three.select(shared).collect())) == Counter(map(tuple, four.select(shared).collect()))
    assert four.where("hasDiff = 0 and abs(consumedRevenue_diff) >= 0.01").isEmpty()
    assert four.where("consumedRevenue_left <> 0 and consumedRevenue_right <> 0").count() > 0
