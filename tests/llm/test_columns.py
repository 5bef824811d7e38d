"""Other columns pass through every operator, whatever their names are; empty tables give empty results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from twinledger.llm.language import language
from twinledger.llm.quality import quality
from twinledger.llm.spans import without_repeats
from twinledger.llm.toxicity import toxicity
from twinledger.llm.url_filter import judged

CLASHING = ("prediction", "probability", "rawPrediction", "features", "label", "score", "lang_pred", "_own", "_gone", "_words",
            "_text", "_aside", "suffix", "_found", "host", "n_removed", "text_", "gram", "at")


@pytest.fixture(scope="module")
def docs(spark):
    # made-up texts
    rows = [(k, None if k == 7 else "You are a fool, you fool!!" if k % 3 == 0 else f"The house number {k} is old.", k % 3 == 0)
            for k in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    return df.select("doc_id", "text", "bad", F.concat(F.lit("http://a.net/"), "doc_id").alias("url"),
                     *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING])


def apply(name, df, docs):
    labelled = docs.select("doc_id", "text", F.col("bad").cast("int").alias("label"), F.lit("en").alias("lang"))
    return {"toxicity": lambda: toxicity(df, labelled), "quality": lambda: quality(df, labelled),
            "language": lambda: language(df, labelled, tuple(df.columns)), "spans": lambda: without_repeats(df),
            "urls": lambda: judged(df, "doc_id")}[name]()


@pytest.mark.parametrize("name, own", [
    ("toxicity", {"score"}), ("quality", {"score"}), ("language", {"score", "lang_pred"}),
    ("spans", {"n_removed", "text"}), ("urls", {"host", "path", "rule", "verdict", "score"})])
def test_clashing_columns_and_empty_tables(docs, name, own):
    found = apply(name, docs, docs)
    assert set(found.columns) == set(docs.columns) | own
    kept = [c for c in docs.columns if c not in own]
    assert sorted(map(tuple, found.select(kept).collect()), key=repr) == sorted(map(tuple, docs.select(kept).collect()), key=repr)
    assert apply(name, docs.where("doc_id < 0"), docs).collect() == []
