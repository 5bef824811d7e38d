"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

#: Splits a text into the words that are encoded separately.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Encoded words that a worker remembers, each of at most REMEMBERED_CHARS.
REMEMBERED = 400_000
REMEMBERED_CHARS = 64


@lru_cache(maxsize=2)
def rank_table(path: str) -> dict[bytes, int]:
    """Rank, which is also the id, of every piece in a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, filter(bytes.strip, lines))}


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: the adjacent pair with the lowest rank is merged until none has a rank."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    open_ = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
    heapq.heapify(open_)
    while open_:
        _, a, stop = heapq.heappop(open_)
        b = end[a]
        # a pair is out of date once either of its pieces has changed
        if not b or b >= n or end[b] != stop:
            continue
        end[a], end[b] = stop, 0
        if stop < n:
            before[stop] = a
        for left in (before[a], a):
            if left >= 0 and end[left] < n:
                rank = ranks.get(word[left:end[end[left]]])
                if rank is not None:
                    heapq.heappush(open_, (rank, left, end[end[left]]))
    ids, a = [], 0
    while a < n:
        ids.append(ranks[word[a:end[a]]])
        a = end[a]
    return ids


class BytePairs:
    """Encodes and decodes texts with the ranks of one file; repeated words are merged once."""

    def __init__(self, path: str) -> None:
        import regex

        self.split = regex.compile(PATTERN).findall
        self.ranks = rank_table(path)
        self.pieces = {i: piece for piece, i in self.ranks.items()}
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str | None) -> list[int]:
        ids, known = [], self.known
        for word in self.split(text or ""):
            found = known.get(word)
            if found is None:
                found = merged(word.encode(), self.ranks)
                if len(word) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def encoded(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row; a null text has none. ``ranks`` is the rank file's path."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(ranks)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([pairs.encode(x.as_py()) for x in part.column(1)],
                                              pa.list_(pa.int32()))], ["doc_id", "ids"])
    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` of the decimal ids joined by one space, and
    ``decoded_sha256`` of the decoded bytes. A null text counts as empty.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(ranks)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column(1):
                ids = pairs.encode(text.as_py())
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                text_sha.append(hashlib.sha256(pairs.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(text_sha, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark, sf_dir: str) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table."""
    return round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
