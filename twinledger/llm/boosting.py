"""Gradient-boosted trees with calibrated scores, trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample(labelled: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` labelled rows at most, chosen by a hash of their key and the same each time."""
    there = labelled.count()
    if there <= rows:
        return labelled
    part = int(rows / there * (1 << 30))
    return labelled.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < part)


def boosted_scores(train: DataFrame, trees: int = 20, depth: int = 4
                   ) -> Callable[[DataFrame], DataFrame]:
    """Learn ``label`` (0 or 1) from the array column ``features``.

    Returns a function that adds ``score``, a probability from 0 to 1, to a table with such
    features. Four fifths of each label's rows grow the trees and the rest calibrates their output;
    rows with equal features stay together. If that leaves the trees without one of the labels, they
    grow from all rows and aren't calibrated. With a single label every row gets the share of ones.
    """
    rows = train.select(array_to_vector("features").alias("features"),
                        F.col("label").cast("double").alias("label"),
                        F.pmod(F.xxhash64("features", F.lit(7)), F.lit(1 << 30)).alias("place"))
    rows = rows.coalesce(4).persist()
    fifths = {r["label"]: r["fifth"] for r in
              rows.groupBy("label").agg(F.percentile_approx("place", 0.2).alias("fifth")).collect()}
    if len(fifths) < 2:
        rows.unpersist()
        return lambda df: df.withColumn("score", F.lit(float(max(fifths, default=0.0))))
    held = F.col("place") <= F.when(F.col("label") == 1, fifths[1.0]).otherwise(fifths[0.0])
    calibrated = rows.where(~held).select("label").distinct().count() == 2
    trained = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.2, seed=1,
                            minInstancesPerNode=5).fit(rows.where(~held) if calibrated else rows)
    level = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="score").fit(
        trained.transform(rows.where(held)).select("probability", "label")) if calibrated else None
    rows.unpersist()

    def scored(df: DataFrame) -> DataFrame:
        out = trained.transform(df.withColumn("features", array_to_vector("features")))
        out = level.transform(out) if level else out.withColumn("score", vector_to_array("probability")[1])
        return out.drop("features", "rawPrediction", "probability", "prediction"
                                         ).withColumn("score", F.greatest(F.least("score", F.lit(1.0)),
                                                                          F.lit(0.0)))
    return scored
