"""Texts scored by how well two dictionaries compress them. All texts are made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from twinledger.llm.quality import quality

GOOD = "the river runs past old houses and people walk along its banks every evening".split()
BAD = "BUY $$$ now!!! click>> 100% FREE >>> win ### cash @@@ deal".split()
SCHEMA = "doc_id bigint, text string, label int"


def texts(n: int, seed: int):
    rng = random.Random(seed)
    return [(k, " ".join(rng.choices(BAD if k % 3 == 0 else GOOD, k=rng.randint(20, 900))), int(k % 3 != 0))
            for k in range(n)]


def test_held_out_texts_are_told_apart(spark):
    odd = [(900, None, None), (901, "", None), (902, None, 1), (903, "x", 7)]
    train = spark.createDataFrame(texts(200, 1) + odd, SCHEMA)
    new = spark.createDataFrame([(*x, 0.25, "own") for x in texts(90, 2) + odd],
                                SCHEMA + ", score double, difference string")
    found = quality(new, train)
    assert found.columns == ["doc_id", "text", "label", "score", "difference"]
    rows = found.collect()
    assert len(rows) == 94 and all(0 <= r.score <= 1 and r.difference == "own" for r in rows)
    assert all((r.score >= 0.5) == r.label for r in rows if r.doc_id < 900)
    assert len({r.score for r in rows if not r.text}) == 1


def test_scores_with_few_or_no_labels(spark):
    new = spark.createDataFrame([(1, "the river runs", 1), (1, "the river runs", 1), (2, "FREE $$$ cash", 0)], SCHEMA)
    for rows, scores in (([], {0.5}), (texts(3, 1)[1:], {1.0}), (texts(1, 1), {0.0})):
        assert {r.score for r in quality(new, spark.createDataFrame(rows, SCHEMA)).collect()} == scores
    few = quality(new, spark.createDataFrame(texts(2, 1), SCHEMA)).orderBy("doc_id").collect()
    assert few[0].score == few[1].score and len(few) == 3
    assert quality(new.where(F.lit(False)), spark.createDataFrame(texts(9, 1), SCHEMA)).collect() == []


def test_a_very_long_text_counts_as_a_whole(spark):
    # a good start, followed by far more of the other kind
    text = " ".join(GOOD * 20 + BAD * 60_000)
    new = spark.createDataFrame([(1, text, 0)], SCHEMA)
    assert quality(new, spark.createDataFrame(texts(200, 1), SCHEMA)).first().score < 0.5
