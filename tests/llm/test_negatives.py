"""Hard negatives against plain scoring of all rows, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from twinledger.llm import negatives
from twinledger.llm.negatives import hard_negatives, summaries

SCHEMA = "vec_id bigint, label bigint, embedding array<double>, rank string"


def expected(rows):
    """Everything scored exactly; rows are complete and of equal dimension."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors, found = np.array([r[2] for r in rows]), []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            found += [(ids[a], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(fit[:3])]
    return sorted(found)


def test_equals_exact_scoring(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 150)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    rng = np.random.default_rng(3)
    centres = rng.integers(-9, 9, (6, 20))
    rows = [(k, int(rng.integers(4)), (centres[k % 6] + rng.integers(-4, 4, 20)).astype(float).tolist(), "x")
            for k in range(500)]
    # a third of all vectors are the same, so that most scores tie
    rows = [(k, label, [3.0] * 20 if k % 3 == 0 else v, x) for k, label, v, x in rows]
    odd = [(1000, None, [1.0] * 20, ""), (1010, 1, None, ""), (1020, 1, [], ""), (1030, 2, [float("nan")] * 20, ""),
           (1040, 3, [None, 1.0] * 10, ""), (1050, 1, [1.0, 2.0], ""), (None, 1, [1.0] * 20, "")]
    found = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_few_rows(spark):
    anchor = F.col("vec_id") == 0
    assert hard_negatives(spark.createDataFrame([], SCHEMA), anchor).collect() == []
    alone = [(0, 1, [2.0, 0.0], ""), (0, 1, [2.0, 0.0], ""), (1, 2, [1.0, 0.0], "")]
    assert hard_negatives(spark.createDataFrame(alone, SCHEMA), anchor).collect() == []
    more = [*alone, (2, 1, [1.0, 1.0], ""), (3, 1, [0.0, 1.0], "")]
    # the positive 3 scores 0, and no other row does
    assert hard_negatives(spark.createDataFrame(more, SCHEMA), anchor).collect() == []
    more.append((4, 3, [0.5, 9.0], ""))
    assert [tuple(r) for r in hard_negatives(spark.createDataFrame(more, SCHEMA), anchor).collect()] == [
        (0, 2, 1, 4, 2.0, 1.0)]


def test_summaries_bound_every_score():
    a, b = np.random.default_rng(1).normal(size=(2, 50, 13))
    scores, reach = a @ b.T, []
    for (mean_a, rest_a), (mean_b, rest_b) in zip(summaries(a), summaries(b)):
        reach.append(rest_a @ rest_b.T)
        assert (np.abs(scores - mean_a @ mean_b.T) <= reach[-1] + 1e-9).all()
    assert reach[0].mean() > reach[1].mean() > reach[2].mean()
