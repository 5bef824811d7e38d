"""Document fingerprints: all shingle hashes below a fixed fraction of the hash space.

Fingerprints of any two texts can be compared or merged, however unequal their lengths, because both
keep the same part of the shingle space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm import text as words

#: One shingle in this many stays.
SCALE = 8
#: Hashes below it are in the kept part of the hash space.
LIMIT = np.uint64((1 << 64) // SCALE)


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """Sorted shingle hashes that each text keeps.

    A text without one in the kept part of the hash space has its smallest one, which lies above it.
    """
    out = []
    for _, _, units, bounds in words.slices(texts):
        grams, at = words.shingles(units, bounds)
        low = grams < LIMIT
        low[at[:-1][np.diff(at) > 0]] = True
        kept, at = grams[low], np.concatenate(([0], np.cumsum(low)))[at]
        out += [kept[a:b] for a, b in zip(at[:-1], at[1:])]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles, from 0 to 1; two empty sketches are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def containment(a: np.ndarray, b: np.ndarray) -> float | None:
    """Estimated share of the shingles of ``a`` that ``b`` has too.

    None if it is unknown, as ``a`` has shingles but none in the kept part of the hash space. A text
    without shingles is contained in any other.
    """
    if not len(a):
        return 1.0
    kept = a[a < LIMIT]
    return len(np.intersect1d(kept, b, assume_unique=True)) / len(kept) if len(kept) else None


def written(sketch: np.ndarray) -> str:
    return sketch.astype(">u8").tobytes().hex()


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row; a null text counts as empty, with an empty one."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([written(x) for x in sketches(batch.column(1))], pa.string())],
                ["doc_id", "fingerprint"])
    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """Deal ``doc_id`` and ``text`` out in descending order of doc_id, each part with its successor.

    The first row of the following part closes a part as a ``guest``; the first row of all closes the
    last one. Only the bounds of the parts pass through the driver. A null doc_id comes last.
    """
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ranges = sorted((r["low"], r["high"]) for r in
                    docs.select(place.alias("place")).repartitionByRange(parts, "place")
                    .groupBy(F.spark_partition_id()).agg(F.min("place").alias("low"),
                                                         F.max("place").alias("high")).collect())[::-1]
    if not ranges:
        return docs.select("doc_id", "text", F.lit(0).alias("part"), F.lit(False).alias("guest"))
    lows, highs = F.lit([r[0] for r in ranges]), F.lit([r[1] for r in ranges])
    own = F.size(F.filter(lows, lambda low: low > place))
    at = F.array(F.struct(own.alias("part"), F.lit(False).alias("guest")))
    before = F.array(F.struct(F.pmod(own - 1, F.lit(len(ranges))).alias("part"), F.lit(True).alias("guest")))
    return (docs.withColumn("at", F.explode(F.when(F.array_contains(highs, place), F.concat(at, before))
                                            .otherwise(at)))
            .select("doc_id", "text", "at.part", "at.guest").repartition(parts, "part")
            .sortWithinPartitions("part", "guest", F.desc_nulls_last("doc_id"), "text"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for batch in batches:
        for first in range(0, batch.num_rows, 512):
            held += zip(*(c.to_pylist() for c in batch.slice(first, 512).columns))
            pairs = [(a, b) for a, b in zip(held, held[1:]) if not a[3]]
            texts = [a[1] for a, _ in pairs]
            edited = [a[1][:len(a[1]) - len(a[1]) // 2] + b[1][:len(a[1]) // 2] for a, b in pairs]
            own, other, later = (sketches(pa.array(x, pa.large_string())) for x in
                                 (texts, edited, [b[1] for _, b in pairs]))
            yield pa.RecordBatch.from_arrays([
                pa.array([a[0] for a, _ in pairs], pa.int64()),
                pa.array([len(x) for x in texts], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                pa.array([written(x) for x in own], pa.string()),
                pa.array([written(x) for x in other], pa.string()),
                pa.array(list(map(likeness, own, other)), pa.float64()),
                pa.array(list(map(likeness, own, later)), pa.float64())],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"])
            held = held[-1:]


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with that of an edited copy and of the next document.

    The copy's last half is replaced by as many characters from the start of the next document in
    descending order of doc_id; the first one follows the last. A document alone follows itself.
    """
    return with_next(docs).mapInArrow(
        _edited, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table and how they answer to an edit."""
    return edit_sensitivity(spark.read.parquet(f"{sf_dir}/documents.parquet"))
