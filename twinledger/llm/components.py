"""Connected components of a link table, as a few joins per pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm.storage import stored

#: Links of a task that are joined up together.
TOGETHER = 1 << 20


def forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``size`` items reaches over the links ``a[i] - b[i]``."""
    label = np.arange(size)
    while True:
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            return label
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label = label[label]


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest one that it reaches over the links of its task."""
    held: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        a, b = (np.concatenate([x.column(k).to_numpy() for x in held]) for k in (0, 1))
        held.clear()
        nodes, index = np.unique(np.concatenate((a, b)), return_inverse=True)
        label = forest(len(nodes), index[:len(a)], index[len(a):])
        own = label != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[label[own]])], ["a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= TOGETHER:
            yield joined()
    if held:
        yield joined()


def _settled(pairs: DataFrame) -> bool:
    """Whether every node has either one link to a smaller node or links to larger nodes only."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        pairs.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("n")).where("n > 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it reaches.

    ``links`` has the long columns ``a`` and ``b``; order, repeats and links of a node to itself
    don't matter, rows with a null are left out. Returns ``node`` and ``component`` for each node
    with a link to another. Each task joins up its own links first, which settles a table that fits
    one task. Otherwise each pass hooks all larger neighbours of a node to its smallest one and then
    all smaller ones, so the table never outgrows the links and a few passes are enough. A pass is a
    plan of many small stages, each of which takes memory of the driver, so none is made in vain.
    """
    def joined_up(links: DataFrame) -> DataFrame:
        return stored(links.distinct().mapInArrow(_joined_up, "a long, b long"), "links")

    pairs = joined_up(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while not _settled(pairs):
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        hooked = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"),
                                                               F.col("m").alias("b")).distinct()
        smallest = hooked.groupBy("a").agg(F.min("b").alias("m"))
        inner = hooked.join(smallest, "a").where("b <> m").select("b", "m")
        pairs = joined_up(smallest.union(inner).toDF("a", "b"))
    return pairs.union(pairs.select("b", "b").distinct()).toDF("node", "component")
