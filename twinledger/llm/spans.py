"""Remove passages that documents repeat, by hashing runs of words that start at the same places in each copy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm import text as words
from twinledger.llm.columns import put_back, set_aside
from twinledger.llm.storage import stored

#: Words of a run.
RUN_WORDS = 25
#: Among so many words in a row, one at least starts a run.
STEP = 8

_CLOSES = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_BREAKS = np.isin(np.arange(256), [10, 13])
_INNER = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def sentences(units: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sentences end, as rising places in the bytes, and each row's bounds among them.

    A sentence ends behind ``.``, ``!`` or ``?`` and whatever marks follow up to the next white
    space, at a line break, and at the end of its text.
    """
    closes = _CLOSES[units]
    closes[:-1] &= ~_INNER[units[1:]]
    space = np.isin(units, np.frombuffer(b"\t\n\v\f\r ", np.uint8))
    # the first white space behind each closing mark
    gaps = np.append(np.flatnonzero(space), len(units))
    ends = gaps[np.searchsorted(gaps, np.flatnonzero(closes))]
    ends = np.concatenate((ends, np.flatnonzero(_BREAKS[units]), bounds[1:]))
    # a text that closes without white space ends with its row, not in the next one
    row = np.searchsorted(bounds, np.concatenate((np.flatnonzero(closes), np.flatnonzero(
        _BREAKS[units]), bounds[1:] - 1)), "right")
    ends = np.unique(np.minimum(ends, bounds[np.minimum(row, len(bounds) - 1)]))
    ends = ends[ends > 0]
    return ends, np.searchsorted(ends, bounds, "right")


def _runs(hashed: np.ndarray, at: np.ndarray, closed: np.ndarray) -> np.ndarray:
    """First words of the runs by which repeats are found.

    ``at`` has the first word of each row, and ``closed`` the number of words before each sentence's
    end. A run starts at each sentence and one ends with it, so that repeated sentences are covered
    up to both of their edges. Where STEP words in a row start none of these, the one with the
    smallest hash does, which is the same in every copy wherever its sentences end.
    """
    n = len(hashed)
    room = np.repeat(at[1:], np.diff(at)) - np.arange(n) - RUN_WORDS
    taken = np.zeros(n + 1, bool)
    taken[np.concatenate((at, closed, closed[closed >= RUN_WORDS] - RUN_WORDS))] = True
    taken = taken[:n] & (room >= 0)
    so_far = np.concatenate(([0], np.cumsum(taken)))
    first = np.arange(max(n - STEP + 1, 0))
    first = first[(room[first] >= STEP - 1) & (so_far[first + STEP] == so_far[first])]
    if len(first):
        grams = np.zeros(n, np.uint64)
        whole = np.flatnonzero(room >= 0)
        grams[whole] = words.run_hashes(hashed, whole, whole + RUN_WORDS)
        taken[first + np.lib.stride_tricks.sliding_window_view(grams, STEP)[first].argmin(1)] = True
    return np.flatnonzero(taken)


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, _, units, bounds in words.slices(batch.column(1)):
            hashed, at = words.words(units, bounds)
            starts, _ = words.edges(words.in_word(units), bounds)
            first = _runs(hashed, at, np.searchsorted(starts, sentences(units, bounds)[0]))
            row = np.searchsorted(at, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row + start)), pa.array(first - at[row], pa.int32()),
                 pa.array(words.run_hashes(hashed, first, first + RUN_WORDS).view(np.int64))],
                ["at", "first", "gram"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the runs whose first words are listed in the last column out of the last but one."""
    for batch in batches:
        texts, gone = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
        out, counts = texts.to_pylist(), np.zeros(len(texts), np.int64)
        for i in np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False)):
            units = np.frombuffer(out[i].encode(), np.uint8)
            bounds = np.array([0, len(units)])
            starts, ends = words.edges(words.in_word(units), bounds)
            drop = np.zeros(len(starts), bool)
            for first in gone[int(i)].as_py():
                drop[first:first + RUN_WORDS] = True
            closed = np.searchsorted(starts, sentences(units, bounds)[0])
            counts[i] = len(np.unique(np.searchsorted(closed, np.flatnonzero(drop), "right")))
            # a word goes with the white space before it, the last one also with what follows
            ends[-1] = len(units)
            out[i] = units[np.repeat(~drop, np.diff(ends, prepend=0))].tobytes().decode()
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(out, texts.type), pa.array(counts)],
            [*batch.schema.names[:-2], "text", "n_removed"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word that lies in a repeated run, except in the run's first occurrence.

    ``docs`` needs ``doc_id`` (an integer) and ``text``. A run has RUN_WORDS words; letter case and
    white space don't count. Every passage of RUN_WORDS + STEP words is found, and a shorter one of
    RUN_WORDS if it starts or ends with a sentence in each copy. Where a passage's edge lies inside a
    sentence, fewer than STEP + 1 of its words stay there. The first occurrence is the one with the
    smallest doc_id, and within a document the earliest; a null doc_id comes last. Returns all rows
    and columns, with the remaining ``text`` (perhaps empty) and ``n_removed``, the number of
    sentences removed wholly or in part; an own column of that name is replaced. Null texts stay
    null. Rows that repeat both doc_id and text are one document and get the same result.
    """
    columns, used = docs.columns, ("doc_id", "text")
    docs = set_aside(docs, *used)
    at = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                  F.xxhash64("text").alias("own"))
    runs = (docs.where("text <> ''").select(at.alias("at"), "text")
            .mapInArrow(_found, "at struct<doc:long,own:long>, first int, gram long"))
    place = F.struct("at", "first")
    # most runs occur once, so their hashes are counted alone before any places are moved; all three tables are
    # written first, so that each join deals both sides out itself and can split a very common run
    often = stored(runs.groupBy("gram").count().where("count > 1").select("gram"), "often")
    again = stored(runs.join(often, "gram"), "again")
    origin = stored(again.groupBy("gram").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
                    .where("origin <> latest").select("gram", "origin"), "repeats")
    gone = (again.join(origin, "gram").where(place != F.col("origin"))
            .groupBy(F.col("at").alias("_at")).agg(F.collect_set("first").alias("_gone")))
    others = [c for c in docs.columns if c != "text"]
    joined = docs.withColumn("_own", at).join(gone, F.col("_own") == F.col("_at"), "left")
    schema = docs.select(*others, "text").withColumn("n_removed", F.lit(0).cast("long")).schema
    cut = joined.select(*others, "text", "_gone").mapInArrow(_cut, schema)
    return put_back(cut, columns, used, "n_removed")


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table without the passages that an earlier document has."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs)
