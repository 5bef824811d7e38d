"""Similarity join of vectors in the order of an epsilon grid.

Vectors of length one with a cosine of at least COSINE lie within EPSILON of each other. All vectors
are turned so that their leading coordinates vary most, and sorted by the grid cells of these
coordinates. The sorted sequence is cut into intervals. Tasks join two intervals each by halving
them again and again, and skip blocks whose bounds lie further apart than EPSILON.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm.boosting import sample
from twinledger.llm.components import components, forest
from twinledger.llm.storage import stored

#: Vectors link from this cosine on.
COSINE = 0.9
EPSILON = (2 - 2 * COSINE) ** 0.5
#: Vectors from which the principal directions are learned, at most. They only affect the order.
TURNED_ROWS = 10_000
#: Leading coordinates that are compared before all others, and those that the order follows.
LEADING, SORTED = 16, 6
#: Vectors of an interval, about, and of a block that is compared at once.
INTERVAL, BLOCK = 8192, 512
#: Cosines this close to the limit are computed again in double precision.
DOUBTFUL = 1e-5


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists without nulls as a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # scaled first, so that neither huge nor tiny components leave the range of doubles
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _directions(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal directions of the vectors of each dimension."""
    found = {}
    rows = sample(nodes, "node", TURNED_ROWS).select("embedding").toArrow()["embedding"].to_pylist()
    for size in {len(x) for x in rows}:
        unit = _unit(np.array([x for x in rows if len(x) == size], np.float64))
        found[size] = np.linalg.eigh(np.cov(unit.T, bias=True).reshape(size, size))[1][:, ::-1][:, :LEADING]
    return found


def _placed(directions: dict[int, np.ndarray]):
    """Make the function that gives each vector its place in the order of the grid."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column(2)], np.int64)
            place = np.zeros(len(sizes), np.int64)
            for size in set(sizes.tolist()):
                own = np.flatnonzero(sizes == size)
                turn = directions.get(size, np.eye(size)[:, :LEADING])
                lead = _unit(_matrix(batch.column(2).take(pa.array(own)))) @ turn[:, :SORTED]
                cells = np.clip(np.floor(lead / EPSILON + 4), 0, 7).astype(np.int64)
                for k in range(cells.shape[1]):
                    place[own] = place[own] * 8 + cells[:, k]
                # within a cell by the first coordinate and the node, so that a full cell is cut as
                # well; 53 bits in all, which doubles hold exactly
                place[own] = place[own] << 20 | ((lead[:, 0] + 1) * ((1 << 19) - 1)).astype(np.int64)
                place[own] = place[own] << 15 | (batch.column(0).to_numpy()[own] & 0x7FFF)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)],
                                             [*batch.schema.names, "place"])
    return rows


def _joined(left: tuple, right: tuple, same: bool, directions: dict[int, np.ndarray]):
    """Links of two intervals as weights by row and as a forest, by joining halves recursively."""
    (a, copies_a), (b, copies_b) = left, right
    size = a.shape[1]
    turn = directions.get(size, np.eye(size)[:, :LEADING])
    lead_a, lead_b = a @ turn, b @ turn
    near_a, near_b = a.astype(np.float32), b.astype(np.float32)
    count_a, count_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    label = np.arange(len(a) if same else len(a) + len(b))
    shift = 0 if same else len(a)

    def join(a0: int, a1: int, b0: int, b1: int) -> None:
        nonlocal label
        if same and b1 <= a0:
            return
        gap = np.maximum(lead_a[a0:a1].min(0) - lead_b[b0:b1].max(0),
                         lead_b[b0:b1].min(0) - lead_a[a0:a1].max(0))
        if (np.maximum(gap, 0) ** 2).sum() > EPSILON ** 2 + DOUBTFUL:
            return
        if max(a1 - a0, b1 - b0) > BLOCK:
            for x0, x1 in halves(a0, a1):
                for y0, y1 in halves(b0, b1):
                    join(x0, x1, y0, y1)
            return
        cosines = near_a[a0:a1] @ near_b[b0:b1].T
        x, y = np.nonzero(cosines >= COSINE - DOUBTFUL)
        doubtful = cosines[x, y] < COSINE + DOUBTFUL
        x, y = x + a0, y + b0
        good = np.ones(len(x), bool)
        good[doubtful] = np.einsum("ij,ij->i", a[x[doubtful]], b[y[doubtful]]) >= COSINE
        if same:
            good &= x < y
        x, y = x[good], y[good]
        if len(x):
            count_a[:] += np.bincount(x, copies_b[y], len(a)).astype(np.int64)
            count_b[:] += np.bincount(y, copies_a[x], len(b)).astype(np.int64)
            label = label[forest(len(label), np.concatenate((x, np.arange(len(label)))),
                                 np.concatenate((y + shift, label)))]

    def halves(start: int, end: int) -> list[tuple[int, int]]:
        middle = start + -(-(end - start) // (2 * BLOCK)) * BLOCK
        return [(start, end)] if end - start <= BLOCK else [(start, middle), (middle, end)]

    join(0, len(a), 0, len(b))
    return (count_a + count_b if same else np.concatenate((count_a, count_b))), label


def _compared(directions: dict[int, np.ndarray]):
    """Make the function that joins the two intervals of a task."""
    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("node", "ascending")]).combine_chunks()
        side = table["side"].to_numpy()
        nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        same = table["i"][0].as_py() == table["j"][0].as_py()
        rows = [np.flatnonzero(side == 0), np.flatnonzero(side == int(not same))]
        if not all(map(len, rows)):
            return pa.table({"node": nodes[:0], "n": nodes[:0], "other": nodes[:0]})
        parts = [(_unit(_matrix(table["embedding"].take(pa.array(x)).combine_chunks())), copies[x])
                 for x in rows]
        counts, label = _joined(*parts, same, directions)
        nodes = nodes[rows[0] if same else np.concatenate(rows)]
        linked = counts > 0
        return pa.table({"node": nodes[linked], "n": counts[linked], "other": nodes[label[linked]]})
    return links


def vector_join(vectors: DataFrame) -> DataFrame:
    """Link vectors with a cosine of at least COSINE.

    ``vectors`` needs ``vec_id`` (an integer) and ``embedding`` (an array of numbers). Returns for
    each row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest vec_id
    reachable over links, itself included) and ``kept``, whether these two are the same. Null, empty
    and zero vectors and those with null or non-finite components link with nothing, nor do vectors
    of unequal dimensions or rows with a null vec_id. Equal vectors are compared once for all.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = (F.col("vec_id").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False))
              & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                                    & (F.abs(x) < float("inf"))), F.lit(False))
              & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = stored(vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding")), "vectors")
    full = rows.where("embedding is not null")
    nodes = full.groupBy(F.xxhash64("embedding").alias("node")).agg(
        F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    directions = _directions(nodes)
    kind = nodes.schema["embedding"].dataType.simpleString()
    placed = stored(nodes.mapInArrow(_placed(directions), f"node long, copies long, embedding {kind}, "
                                     "place long").withColumn("dims", F.size("embedding")), "places")

    cut = []
    for dims, n in placed.groupBy("dims").count().collect():
        parts = -(-n // INTERVAL)
        own = placed.where(F.col("dims") == dims)
        bounds = own.stat.approxQuantile("place", [k / parts for k in range(1, parts)],
                                         1 / (8 * parts)) if parts > 1 else []
        cut.append(own.withColumn("interval", F.size(F.filter(
            F.lit([int(b) for b in bounds]).cast("array<long>"), lambda b: b < F.col("place"))) if bounds else F.lit(0))
            .withColumn("parts", F.lit(parts)))
    if not cut:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    tasks = None
    for part in cut:
        tasks = part if tasks is None else tasks.unionByName(part)
    tasks = tasks.withColumn("pair", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(
            F.least(k, F.col("interval")).alias("i"), F.greatest(k, F.col("interval")).alias("j"),
            (k < F.col("interval")).cast("int").alias("side")))))
    links = stored(tasks.select("dims", "pair.i", "pair.j", "pair.side", "node", "copies", "place", "embedding")
                   .groupBy("dims", "i", "j").applyInArrow(_compared(directions),
                                                           "node long, n long, other long"), "pairs")
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    groups = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    found = (rows.withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
             .select("vec_id", "node")
             .join(placed.select("node", "copies"), "node", "left").join(counts, "node", "left")
             .join(groups.select("node", "component"), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = found.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return found.join(least, "component", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_links(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return vector_join(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
