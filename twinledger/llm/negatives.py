"""Hard negatives: rows of another label that score almost as high as an anchor's best positives.

Scores are inner products. Each vector is cut into segments, and each segment is summed up by its mean
and its deviation, the length of what is left without the mean. For two segments, the product of the
means, plus or minus the product of the deviations, bounds the inner product. Blocks of vectors are
compared by these bounds first, from one segment a vector to ever shorter ones. Only rows and anchors
that can still add to a result are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Best rows of the same label that negatives are sought for, and negatives for each.
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of its positive.
LOW, HIGH = 50, 95
#: Segments of a vector, from coarse to fine.
SEGMENTS = (1, 4, 16)
#: Anchors and rows that a task compares, about.
ANCHORS, ROWS = 1 << 15, 1 << 15
#: Anchors and rows that are compared at once.
TILE_ANCHORS, TILE_ROWS = 256, 4096


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Scaled means and deviations of each vector's segments, for every number of segments."""
    found, size = [], vectors.shape[1]
    for n in SEGMENTS:
        starts = np.unique(np.arange(n) * size // n)
        lengths = np.diff(np.append(starts, size))
        means = np.add.reduceat(vectors, starts, axis=1) / lengths
        rest = vectors - np.repeat(means, lengths, axis=1)
        found.append((means * np.sqrt(lengths), np.sqrt(np.add.reduceat(rest * rest, starts, axis=1))))
    return found


class Side:
    """The vectors of one side of a comparison with their summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors, self.summaries = ids, labels, vectors, summaries(vectors)


def best_partners(anchors: Side, rows: Side, low: np.ndarray, high: np.ndarray, count: int, same: bool
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` best rows of each anchor within each of its ranges of scores.

    ``low`` and ``high`` have a row for each anchor and a column for each range. Partners have the
    anchor's label if ``same``, otherwise another one, and never its id. Rows must come in the order
    of their ids. Returns the places of anchor, range and row, and the score of each partner.
    """
    found: list[list[np.ndarray]] = []
    for a in range(0, len(anchors.ids), TILE_ANCHORS):
        tile = np.arange(a, min(a + TILE_ANCHORS, len(anchors.ids)))
        floor, kept = low[tile].copy(), [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        for b in range(0, len(rows.ids), TILE_ROWS):
            own, near = np.arange(len(tile)), np.arange(b, min(b + TILE_ROWS, len(rows.ids)))
            for (mean_a, rest_a), (mean_b, rest_b) in zip(anchors.summaries, rows.summaries):
                middle = mean_a[tile[own]] @ mean_b[near].T
                reach = rest_a[tile[own]] @ rest_b[near].T
                reach += 1e-9 * (np.abs(middle) + reach)
                open_ = ((middle + reach >= floor[own].min(1)[:, None])
                         & (middle - reach <= high[tile[own]].max(1)[:, None])
                         & ((anchors.labels[tile[own]][:, None] == rows.labels[near]) == same))
                own, near = own[open_.any(1)], near[open_.any(0)]
                if not len(own):
                    break
            if not len(own):
                continue
            scores = anchors.vectors[tile[own]] @ rows.vectors[near].T
            fits = (((anchors.labels[tile[own]][:, None] == rows.labels[near]) == same)
                    & (anchors.ids[tile[own]][:, None] != rows.ids[near]))
            for k in range(low.shape[1]):
                inside = np.where(fits & (scores >= floor[own, k][:, None]) & (scores <= high[tile[own], k][:, None]),
                                  scores, -np.inf)
                if len(near) > count:
                    least = np.partition(inside, -count, axis=1)[:, -count]
                    inside[inside < least[:, None]] = -np.inf
                x, y = np.nonzero(inside > -np.inf)
                kept = [np.concatenate(z) for z in zip(kept, (own[x], np.full(len(x), k), near[y], inside[x, y]))]
            # the best ones so far, ties by id; the last of them is what later rows must reach
            order = np.lexsort((kept[2], -kept[3], kept[1], kept[0]))
            kept = [z[order] for z in kept]
            group = kept[0] * low.shape[1] + kept[1]
            rank = np.arange(len(group)) - np.searchsorted(group, group)
            kept = [z[rank < count] for z in kept]
            last = rank[rank < count] == count - 1
            floor[kept[0][last], kept[1][last]] = kept[3][last]
        found.append([tile[kept[0]], *kept[1:]])
    return tuple(np.concatenate(z) for z in zip(*found))


def _side(table: pa.Table) -> Side:
    vectors = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return Side(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors.reshape(len(table), -1))


def _partners(count: int, same: bool):
    """Make the function that compares the anchors and rows of a task."""
    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        asked = pc.is_valid(table["ranges"])
        anchors, rows = table.filter(asked), table.filter(pc.invert(asked))
        if not len(anchors) or not len(rows):
            none = np.zeros(0, np.int64)
            return pa.table({"anchor_id": none, "range": none, "vec_id": none, "score": none.astype(float)})
        ranges = anchors["ranges"].to_pylist()
        low, high = np.full((2, len(ranges), max(map(len, ranges))), np.inf)
        high = -high
        for k, own in enumerate(ranges):
            for j, (least, most) in enumerate(own):
                low[k, j], high[k, j] = least, most
        one, other = _side(anchors), _side(rows)
        a, k, b, score = best_partners(one, other, low, high, count, same)
        return pa.table({"anchor_id": one.ids[a], "range": k, "vec_id": other.ids[b], "score": score})
    return compared


def _compare(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], count: int, same: bool) -> DataFrame:
    """Partners of all anchors: every block of anchors meets every block of rows in a task."""
    def dealt(side: DataFrame, own: int, others: int, name: str, other: str) -> DataFrame:
        return side.withColumns({name: F.pmod(F.xxhash64("vec_id"), F.lit(own)),
                                 other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    columns = ("dims", "i", "j", "vec_id", "label", "embedding", "ranges")
    sides = dealt(anchors, blocks[0], blocks[1], "i", "j").select(*columns).unionByName(
        dealt(rows.withColumn("ranges", F.lit(None).cast(anchors.schema["ranges"].dataType)),
              blocks[1], blocks[0], "j", "i").select(*columns))
    found = sides.groupBy("dims", "i", "j").applyInArrow(
        _partners(count, same), "anchor_id long, range long, vec_id long, score double")
    best = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label a little below it.

    ``vectors`` has ``vec_id``, a unique integer, an integer ``label`` and ``embedding``, an array of
    numbers; other columns play no part. ``is_anchor`` picks the anchors. An anchor's positives are
    the POSITIVES other rows of its label with the highest scores. For each, up to NEGATIVES rows of
    other labels are returned whose scores lie within LOW and HIGH percent of the positive's, both
    included, highest first. Ties go to the smaller ``vec_id``. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    Rows with a null id or label take no part, nor do vectors that are null, empty or hold null or
    non-finite components. Vectors only meet others of their own dimension. Should ids repeat, one
    anchor of each id asks, and all rows can answer but those with its id.
    """
    rows = vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("dims"),
        is_anchor.alias("asks"))
    anchors = rows.where("asks").dropDuplicates(["vec_id"])
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(-(-asking // ANCHORS), 1), max(-(-n // ROWS), 1)

    whole = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    positives = _compare(anchors.withColumn("ranges", whole), rows, blocks, POSITIVES, same=True)
    # a score s lies within the range when LOW * p <= 100 * s <= HIGH * p, so vectors times 100 are compared
    wanted = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("positives"))
    asked = anchors.join(wanted, anchors["vec_id"] == wanted["anchor_id"]).withColumns({
        "embedding": F.transform("embedding", lambda x: 100 * x),
        "ranges": F.transform("positives", lambda p: F.array(LOW * p.positive_score, HIGH * p.positive_score))})
    negatives = _compare(asked, rows, blocks, NEGATIVES, same=False)
    return negatives.join(wanted, "anchor_id").withColumn(
        "positive", F.get("positives", F.col("range").cast("int"))).select(
        "anchor_id", "positive.positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive.positive_score", (F.col("score") / 100).alias("negative_score"))
