"""Word and shingle hashes of whole Arrow columns of texts, computed with numpy.

The functions read an Arrow string column's own byte buffer, so no Python string is made per word.
Hashes are 64 bits wide and the same in every process, and a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; one longer text is handled alone.
SLICE_BYTES = 1 << 16
#: Words of a shingle.
SHINGLE_WORDS = 5


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that close values get unrelated results."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_PLACES = mix(np.arange(16)) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_HASH = mix(_LOWER)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def in_word(units: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to a word."""
    return _IN_WORD[units]


def byte_hashes(units: np.ndarray) -> np.ndarray:
    """Hash of each byte, equal for A-Z and a-z."""
    return _BYTE_HASH[units]


def slices(column: pa.Array, size: int = SLICE_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: first row, end row, bytes and each row's offsets."""
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, places, data = column.buffers()
    ends = np.frombuffer(places, dtype=np.int64)[column.offset:column.offset + n + 1]
    units = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, end, units[ends[first]:ends[end]], ends[first:end + 1] - ends[first]
        first = end


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rising powers of a fixed odd number, and of its inverse, for up to ``2**bits`` places."""
    factor = 0x2545F4914F6CDD1D
    found = []
    for base in (factor, pow(factor, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        found.append(np.cumprod(steps, dtype=np.uint64))
    return tuple(found)


def run_hashes(hashed: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every run from ``start`` to ``end``, from the hashes of the single units in order.

    Running sums of powers give each run's own polynomial, shifted to where the run begins.
    """
    n = len(hashed)
    up, down = _powers(max(n.bit_length(), SLICE_BYTES.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashed * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def edges(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds; no run crosses a row's bound."""
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(inside))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def words(units: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (lower-cased A-Z, split at ASCII white space), and each row's bounds."""
    starts, ends = edges(_IN_WORD[units], bounds)
    return run_hashes(_BYTE_HASH[units], starts, ends), np.searchsorted(starts, bounds)


def shingles(units: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's set of word shingles as sorted distinct hashes, and each row's bounds.

    A row with fewer words than a shingle has its whole sequence as one; one without words, none.
    """
    hashed, at = words(units, bounds)
    counts, last = np.diff(at), SHINGLE_WORDS - 1
    padded = np.concatenate((hashed, np.zeros(last, np.uint64)))
    total = np.zeros(len(hashed), np.uint64)
    for k in range(SHINGLE_WORDS):
        total += padded[k:k + len(hashed)] * _PLACES[k]
    whole = np.ones(len(hashed), dtype=bool)
    for k in range(last):
        whole[at[1:][counts > k] - 1 - k] = False
    for row in np.flatnonzero((counts > 0) & (counts <= last)):
        own = hashed[at[row]:at[row + 1]]
        total[at[row]] = np.add.reduce(np.append(own * _PLACES[:len(own)], _PLACES[-len(own)]))
        whole[at[row]] = True
    total = mix(total[whole])
    sizes = np.where(counts <= last, np.minimum(counts, 1), counts - last)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    for a, b in zip(ends[:-1], ends[1:]):
        total[a:b].sort()
    new = np.ones(len(total), dtype=bool)
    new[1:] = total[1:] != total[:-1]
    new[ends[:-1][sizes > 0]] = True
    return total[new], np.concatenate(([0], np.cumsum(new)))[ends]
