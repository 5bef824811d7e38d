"""Column rules and the comparison on small hand-built rows, including odd ones."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from twinledger.functions import LEGACY_LABEL_RULES, canonical_label, has_diff, to_number
from twinledger.operators.align import reconcile

D = decimal.Decimal


def test_lenient_numbers(spark):
    cells = ["12.50", " 0.00 ", "n/a", "", "-", "NaN", "1,234.50", None, "-3", "7."]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = [r.n for r in df.select(to_number("v").alias("n")).collect()]
    assert got == [D("12.5000"), D("0.0000"), None, None, None, None, None, None, D("-3.0000"), None]


def test_label_rules_literal_and_legacy(spark):
    labels = ["Brand + Prop", "Brand  Prop", "Brand  +  Prop", "CoreBrand", "core brand", None]
    df = spark.createDataFrame([(v,) for v in labels], "v string")
    literal = [r.c for r in df.select(canonical_label("v").alias("c")).collect()]
    legacy = [r.c for r in df.select(canonical_label("v", LEGACY_LABEL_RULES).alias("c")).collect()]
    assert literal == ["BRAND+PROP", "BRAND  PROP", "BRAND  +  PROP", "CORE BRAND", "CORE BRAND", None]
    assert legacy == ["BRAND + PROP", "BRAND+PROP", "BRAND  +  PROP", "CORE BRAND", "CORE BRAND", None]


def _side(spark, rows):
    schema = "hotelCode string, date string, channelName string, subChannelName string, brand string, " \
             "bookings decimal(18,4), roomNights decimal(18,4), revenue decimal(18,4)"
    return spark.createDataFrame([(c, "2024-03-05", "META", "G", b, D(x), D(y), D(z)) for c, b, x, y, z in rows],
                                 schema)


def test_comparison_golden_cases(spark):
    left = _side(spark, [
        ("C1", "X", 1, 1, "10.004"),   # within tolerance
        ("D1", "X", 1, 1, "0.03"),     # one cent apart
        ("E1", "X", 1, 1, "5"),        # left only
        ("G1", "X", 0, 0, "0"),        # one-sided zeros
        ("K1", "X", 1, 1, "5"),        # brands differ
        ("L1", "X", 1, 1, "4"),        # two brands on one key
        ("L1", "Y", 1, 1, "6"),
    ])
    right = _side(spark, [
        ("C1", "X", 1, 1, "10"),
        ("D1", "X", 1, 1, "0.02"),
        ("F1", "X", 1, 1, "5"),        # right only
        ("K1", "Y", 1, 1, "5"),
        ("L1", "X", 2, 2, "10"),
    ])
    rows = reconcile(left, right).orderBy("hotelCode", "brand_left").collect()
    got = [(r.hotelCode, r.brand_left, r.revenue_diff, r.hasDiff) for r in rows]
    assert got == [
        ("C1", "X", D("0.0040"), 0),
        ("D1", "X", D("0.0100"), 1),
        ("E1", "X", D("5.0000"), 1),
        ("F1", None, D("-5.0000"), 1),
        ("G1", "X", D("0.0000"), 0),
        ("K1", "X", D("0.0000"), 0),
        ("L1", "X", D("-6.0000"), 1),
        ("L1", "Y", D("-4.0000"), 1),
    ]
    assert sum(r.hasDiff for r in rows) == 5


def test_double_tolerance_lets_one_cent_through(spark):
    df = spark.createDataFrame([(0.03, 0.02), (100.01, 100.0), (float("nan"), 0.0)], "a double, b double")
    flags = [r.f for r in df.select(has_diff([F.col("a") - F.col("b")], "0.01", DoubleType()).alias("f")).collect()]
    assert flags == [0, 1, 1]
