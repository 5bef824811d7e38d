"""Language of documents: known words first, then ever shorter character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm import text as hashing
from twinledger.llm.boosting import sample
from twinledger.llm.columns import ASIDE, put_back

#: Labelled documents that the counts come from, at most.
TRAINING_ROWS = 10_000
#: Length of the longest n-gram, in letters.
LONGEST = 4
#: A word or n-gram is known once it was seen this often.
SEEN = 3
#: Entries of each table, at most; the most frequent ones stay. Every task gets the tables.
ENTRIES = 1 << 17
#: Added to every count.
SMOOTHING = 0.5
#: Bytes of text whose n-grams are counted together. Counting them takes about a hundred times as many.
COUNTED_BYTES = 1 << 18
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """Whether each code point is a letter; made once in a worker."""
    return np.fromiter((chr(x).isalpha() for x in range(0x110000)), bool, 0x110000)


def _letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts one after another, and each text's bounds."""
    texts = [(x or "").lower() for x in texts]
    units = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return units, np.concatenate(([0], np.cumsum([len(x) for x in texts]))).astype(np.int64)


def _in_word(units: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter."""
    return _letter_table()[units]


def _grams(hashed: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of ``size`` within the given words, and the word of each."""
    counts = np.maximum(ends - starts - size + 1, 0)
    word = np.repeat(np.arange(len(starts)), counts)
    first = starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
    return hashing.run_hashes(hashed, first, first + size), word


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words (size 0) and n-grams by language."""
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), dtype=object)
        for first, end, _, _ in hashing.slices(batch.column(0), COUNTED_BYTES):
            units, bounds = _letters(batch.column(0)[first:end].to_pylist())
            starts, ends = hashing.edges(_in_word(units), bounds)
            hashed = hashing.mix(units)
            row = np.searchsorted(bounds, starts, "right") - 1
            for size in range(LONGEST + 1):
                found, word = (_grams(hashed, starts, ends, size) if size else
                               (hashing.run_hashes(hashed, starts, ends), np.arange(len(starts))))
                own = langs[first + row[word]]
                for lang in set(own):
                    grams, n = np.unique(found[own == lang], return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "size": np.full(len(grams), size), "gram": grams.view(np.int64),
                        "lang": pa.array([lang] * len(grams), pa.string()), "n": n})


def learned_tables(labelled: DataFrame) -> tuple[list[str], list[tuple[np.ndarray, np.ndarray]]]:
    """Languages, and for words and each n-gram length the known hashes with log frequencies."""
    counts = (labelled.select("text", "lang").mapInArrow(_counted, "size long, gram long, lang string, n long")
              .groupBy("size", "gram", "lang").agg(F.sum("n").alias("n"))
              .groupBy("size", "gram").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"),
                                           F.sum("n").alias("all"))
              .where(F.col("all") >= SEEN)).persist()
    langs = sorted(r["lang"] for r in labelled.select("lang").distinct().collect())
    tables = []
    for size in range(LONGEST + 1):
        own = (counts.where(F.col("size") == size).orderBy(F.desc("all"), "gram").limit(ENTRIES)
               .select("gram", *[F.coalesce(F.col("n")[x], F.lit(0)).alias(f"n{i}")
                                 for i, x in enumerate(langs)]).toArrow())
        grams = own["gram"].to_numpy().view(np.uint64)
        seen = np.stack([own[f"n{i}"].to_numpy() for i in range(len(langs))], 1) if langs else np.zeros((0, 0))
        order = np.argsort(grams)
        tables.append((grams[order], np.log((seen + SMOOTHING) / (seen.sum(0) + SMOOTHING * (len(seen) + 1))
                                            )[order].astype(np.float32)))
    counts.unpersist()
    return langs, tables


def _lookup(table: tuple[np.ndarray, np.ndarray], found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    known, _ = table
    if not len(known):
        return np.zeros(len(found), bool), np.zeros(len(found), np.int64)
    place = np.minimum(np.searchsorted(known, found), len(known) - 1)
    return known[place] == found, place


def _scores(langs: list[str], tables: list[tuple[np.ndarray, np.ndarray]], kept: int = 1):
    """Make the function that scores the texts in the last column and returns the first ``kept`` columns."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            best, share = [], []
            for first, end, _, _ in hashing.slices(texts):
                units, bounds = _letters(texts[first:end].to_pylist())
                starts, ends = hashing.edges(_in_word(units), bounds)
                row = np.searchsorted(bounds, starts, "right") - 1
                hashed = hashing.mix(units)
                total = np.zeros((end - first, max(len(langs), 1)))
                known, place = _lookup(tables[0], hashing.run_hashes(hashed, starts, ends))
                for k in range(len(langs)):
                    total[:, k] += np.bincount(row[known], tables[0][1][place[known], k], end - first)
                left = np.flatnonzero(~known)
                for size in range(LONGEST, 0, -1):
                    found, word = _grams(hashed, starts[left], ends[left], size)
                    hit, place = _lookup(tables[size], found)
                    n = np.bincount(word[hit], minlength=len(left))
                    weight = 1 / np.maximum(n, 1)[word[hit]]
                    for k in range(len(langs)):
                        total[:, k] += np.bincount(row[left][word[hit]], weight * tables[size][1][place[hit], k],
                                                   end - first)
                    left = left[n == 0]
                there = np.bincount(row, minlength=end - first) > 0
                top = total.argmax(1)
                odds = np.exp(total - total.max(1, keepdims=True))
                score = odds.max(1) / odds.sum(1)
                best += [langs[k] if t and langs else UNKNOWN for k, t in zip(top, there)]
                share += np.where(there & bool(langs), score, 0.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:kept], pa.array(best, pa.string()), pa.array(share, pa.float64())],
                [*batch.schema.names[:kept], "lang_pred", "score"])
    return scored


def language(docs: DataFrame, labelled: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of each row of ``docs``, which has ``text`` and the columns ``keep``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null in either of the last two are
    left out, and at most about TRAINING_ROWS are used, chosen by a hash. Every word of a text adds
    its log frequency in each language. A word that isn't known adds the mean of its known n-grams
    of four letters, or of three, two or one where none is known. Returns ``keep``, ``lang_pred``
    (``und`` for a null text or one without letters) and ``score``, the probability of that
    language, or 0. Repeated rows get the same result. Columns of ``keep`` that are named like these
    two are left out.
    """
    keep = tuple(c for c in keep if c not in ("lang_pred", "score"))
    train = sample(labelled.where("text is not null and lang is not null"), "doc_id", TRAINING_ROWS)
    langs, tables = learned_tables(train)
    # a text that is kept is sent once, not in the struct as well
    others = [c for c in keep if c != "text"]
    rows = docs.select(F.struct(*(others or [F.lit(0)])).alias(ASIDE), "text")
    back = rows.columns[:1 + ("text" in keep)]
    schema = rows.select(*back, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return put_back(rows.mapInArrow(_scores(langs, tables, len(back)), schema), keep, ("text",), "lang_pred", "score")


def held_out(key: str):
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_language(spark, sf_dir: str) -> DataFrame:
    """Predicted languages of the whole ``documents`` table, learned from two thirds of it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = language(docs, docs.where(~held_out("doc_id")).select("doc_id", "text", "lang"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
