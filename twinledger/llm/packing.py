"""Pack tokenized documents into windows of a fixed length."""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Tokens of a window.
WINDOW = 4096
#: Levels into which lengths below a window are sorted.
LEVELS = 16
#: Documents that share a window under one combination, at most.
DEPTH = 4
#: Tokens that are packed together.
TOGETHER = 1 << 21
#: Ends every document.
END = np.array([2], "<u4").tobytes()
#: Characters of encoded words that a worker remembers. They take about twenty times as many bytes.
REMEMBERED = 3 << 21

#: Combinations of at most DEPTH levels that fill a window, as counts by level.
COMBINATIONS = np.array([np.bincount(x, minlength=LEVELS + 1)[1:] for n in range(1, DEPTH + 1)
                         for x in itertools.combinations_with_replacement(range(1, LEVELS + 1), n)
                         if sum(x) == LEVELS], float).T


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the least ``|a @ x - b|``, by growing and shrinking its support."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[1]):
        slope = np.where(free, -np.inf, a.T @ (b - a @ x))
        if free.all() or slope.max() <= 1e-9 * (1 + np.abs(b).sum()):
            break
        free[slope.argmax()] = True
        while free.any():
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if (best[free] > 0).all():
                x = best
                break
            low = free & (best <= 0)
            x = x + (x[low] / (x[low] - best[low] + 1e-300)).min() * (best - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


#: Words for which ``lower`` and PARTS do just what the tokenizer does: Latin letters, digits and signs.
PLAIN = regex.compile("[!-~\u00a1-\u024f]+")
#: The parts into which the tokenizer cuts lower-cased text.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordEncoder:
    """Token ids of texts as little-endian bytes.

    The tokenizer drops white space and never joins what it parts, so words are encoded one by one,
    and repeated words only once. Plain words are cut into the tokenizer's own parts first, which
    words share. A part is also a word, so both are remembered in one place, until they have
    REMEMBERED characters.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[k for x, k in self.tokenizer.get_vocab().items() if x.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}
        self.held = 0

    def _encoded(self, texts: list[str]) -> Iterator[np.ndarray]:
        for k in range(0, len(texts), 10_000):
            for x in self.tokenizer.encode_batch_fast(texts[k:k + 10_000], add_special_tokens=False):
                yield np.array(x.ids, "<u4")

    def _learn_parts(self, parts: list[str]) -> None:
        """Encode many parts in one text; the last token of each says that it is the last."""
        groups = [parts[k:k + 500] for k in range(0, len(parts), 500)]
        for group, ids in zip(groups, self._encoded([" ".join(x) for x in groups])):
            cuts = [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()]
            units = ids.tobytes()
            self.words.update(zip(group, (units[a:b] for a, b in itertools.pairwise(cuts))))
            self.held += sum(map(len, group))

    def _learn(self, words: set[str]) -> None:
        # most words have only letters, and are one part without a search
        whole = {x: x.lower() for x in words if x.isascii() and x.isalpha()}
        words = words.difference(whole)
        plain = {x: tuple(PARTS.findall(x.lower())) for x in words if PLAIN.fullmatch(x)}
        self._learn_parts(list(set(whole.values()).union(*plain.values()).difference(self.words)))
        part = self.words.__getitem__
        joined = {x: part(low) for x, low in whole.items() if x != low}
        joined.update((x, b"".join(map(part, own))) for x, own in plain.items() if own != (x,))
        others = [x for x in words if x not in plain]
        joined.update(zip(others, (x.tobytes() for x in self._encoded(others))))
        self.words.update(joined)
        self.held += sum(map(len, joined))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        split = [(x or "").replace("\n", " ").split(" ") for x in texts]
        new = set().union(*split).difference(self.words)
        if self.held + sum(map(len, new)) > REMEMBERED and self.words:
            self.words.clear()
            new, self.held = set().union(*split), 0
        self._learn(new)
        return [b"".join(map(self.words.__getitem__, x)) + END for x in split]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker, so that later ones know the words of earlier ones."""
    return WordEncoder(path)


def packed(lengths: list[int]) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Cut documents of these lengths into pieces ``(document, start, length)`` by window.

    Returns the full windows, and the pieces that are left for a last one. Lengths below a window are
    sorted into levels; the number of times that each combination of levels is used follows from the
    histogram. What a combination leaves open is filled from the documents that no combination takes.
    """
    windows = [[(d, k, WINDOW)] for d, n in enumerate(lengths) for k in range(0, n - WINDOW + 1, WINDOW)]
    levels: list[list[tuple[int, int, int]]] = [[] for _ in range(LEVELS)]
    for d, n in enumerate(lengths):
        if n % WINDOW:
            levels[(n % WINDOW - 1) * LEVELS // WINDOW].append((d, n - n % WINDOW, n % WINDOW))
    times = nonnegative_least_squares(COMBINATIONS, np.array([len(x) for x in levels], float))
    planned = []
    for k in np.argsort(-times):
        need = COMBINATIONS[:, k].astype(int)
        used = need > 0
        for _ in range(min(int(times[k]), *(len(levels[i]) // need[i] for i in np.flatnonzero(used)))):
            planned.append([levels[i].pop() for i in np.flatnonzero(used) for _ in range(need[i])])
    rest, k = [x for level in levels for x in level], 0

    def fill(window: list[tuple[int, int, int]], room: int) -> int:
        while room and rest:
            d, start, n = rest.pop()
            window.append((d, start, min(n, room)))
            if n > room:
                rest.append((d, start + room, n - room))
            room -= min(n, room)
        return room

    while k < len(planned):
        window, k = planned[k], k + 1
        room = fill(window, WINDOW - sum(n for _, _, n in window))
        while room and k < len(planned):
            # nothing is left to fill gaps with, so the last combination is taken apart
            rest += planned.pop()
            room = fill(window, room)
        if room:
            rest += window
        else:
            windows.append(window)
    while True:
        window = []
        if fill(window, WINDOW):
            return windows, window
        windows.append(window)


def _rows(path: str, keep: int):
    """Make the function that packs one partition, a few million tokens at a time."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, base = _encoder(path), TaskContext.get().partitionId() << 40
        #: doc_id, ids and how many of the document's ids went before
        held: list[tuple[int | None, bytes, int, int]] = []
        numbers = itertools.count(base)

        def batch_of(windows) -> pa.RecordBatch:
            out, pieces = [], []
            for window in windows:
                number, offset = next(numbers), 0
                for d, start, n in window:
                    doc_id, ids, before, total = held[d]
                    out.append((doc_id, before + start, n, total, number, offset))
                    pieces.append(ids[4 * start:4 * (start + n)])
                    offset += n
            columns = [pa.array(x, pa.int64()) for x in list(zip(*out)) or [()] * 6]
            ends = np.cumsum([0, *(len(x) // 4 for x in pieces)]).astype(np.int32)
            columns.insert(3, pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(pieces), "<i4")))
            return pa.RecordBatch.from_arrays(
                columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                held += [(d, ids, 0, len(ids) // 4) for d, ids in
                         zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()))]
                if sum(len(x[1]) for x in held) >= 4 * keep:
                    windows, left = packed([len(x[1]) // 4 for x in held])
                    yield batch_of(windows)
                    held = [(held[d][0], held[d][1][4 * a:4 * (a + n)], held[d][2] + a, held[d][3])
                            for d, a, n in left]
        windows, left = packed([len(x[1]) // 4 for x in held])
        # the last pieces go to shorter sequences, each as long as a power of two
        while left:
            room = 1 << (sum(n for _, _, n in left).bit_length() - 1)
            windows.append([])
            while room:
                d, start, n = left.pop()
                windows[-1].append((d, start, min(n, room)))
                if n > room:
                    left.append((d, start + room, n - room))
                room -= min(n, room)
        yield batch_of(windows)
    return rows


def pack(docs: DataFrame, tokenizer: str, together: int = TOGETHER) -> DataFrame:
    """Tokenize the ``text`` of every row and lay the ids into sequences without padding.

    ``tokenizer`` is the path of the tokenizer's file. A null text has only the closing id. Returns a
    row for each piece: ``doc_id``, ``start`` in its document, ``length``, its token ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. The ids of a sequence's pieces,
    in the order of ``offset``, are the sequence. Every partition packs its own rows, about
    ``together`` tokens at a time. All sequences are full windows but for the last few of a partition,
    which are as long as powers of two.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _rows(tokenizer, together), "doc_id long, start long, length long, ids array<int>, "
        "doc_tokens long, sequence_id long, offset long")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``ids`` by the CRC32 of their little-endian bytes."""
    for batch in batches:
        k = batch.schema.get_field_index("ids")
        ends = batch.column(k).offsets.to_numpy()
        ids = memoryview(batch.column(k).values.to_numpy().astype("<i4", copy=False)).cast("B")
        sums = pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())],
                        pa.int64())
        yield batch.set_column(k, "ids_crc32", sums)


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Where each piece of the ``documents`` table lies in training sequences, with its ids' checksum."""
    pieces = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.mapInArrow(_checksums, "doc_id long, start long, length long, ids_crc32 long, "
                             "doc_tokens long, sequence_id long, offset long")
