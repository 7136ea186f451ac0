"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Every separator the operators use is an ASCII character, so words are cut on bytes. A word is known by
a 64-bit code of its bytes, and a run of words by a 64-bit code of its words' codes; both come from
prefix sums, so a code costs the same whatever its length. Two different runs share a code with a
chance of 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
"""Word bytes when words are what stands between ASCII white space."""

ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
"""Word bytes of lower-cased text when words are ASCII letters, digits and all non-ASCII characters."""

PIECE_BYTES = 1 << 20

_BLOCK = 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_STEP, _WORD_STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


class Words(NamedTuple):
    """Words of a column of texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """How many bytes each text has; null has none."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)


def pieces(
    batches: Iterator[pa.RecordBatch],
    column: str,
    size: int = PIECE_BYTES,
    lengths: Callable[[pa.Array], np.ndarray] = byte_lengths,
) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with about ``size`` bytes of text each, at least one row a slice."""
    for batch in batches:
        total = np.cumsum(lengths(batch.column(column)), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(total, done + size, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all ``texts`` (null: none) and the offsets at which each begins."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case."""
    return _LOWER[data]


def split_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Cut ``texts`` into maximal runs of ``word_bytes``; a null text has no words."""
    data, offsets = text_bytes(texts)
    if lower:
        data = lower_ascii(data)
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = word_bytes[data]
    before = inside[:-1].copy()
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    start = np.flatnonzero(inside[1:] & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[2:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside[1:] & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


@lru_cache
def _powers(step: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``_BLOCK`` powers of ``step`` and of its inverse."""
    up = np.full(_BLOCK, step, np.uint64)
    down = np.full(_BLOCK, pow(step, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _range_codes(values: np.ndarray, start: np.ndarray, end: np.ndarray, step: int, added: int = 0) -> np.ndarray:
    """Codes of the ranges of ``values``, each with ``added``; ``start`` and ``end`` must both ascend.

    A code is a difference of prefix sums. These are worked out block by block and only kept where a range begins
    or ends.
    """
    up, down = _powers(step)
    codes, total, scales = np.zeros(len(start), np.uint64), 0, []
    for at in range(0, len(values) + 1, _BLOCK):
        scales.append(pow(step, at, 1 << 64))
        block = values[at : at + _BLOCK].astype(np.uint64) + np.uint64(added)
        sums = np.empty(len(block) + 1, np.uint64)
        sums[0] = total
        sums[1:] = block * up[: len(block)] * np.uint64(scales[-1])
        np.cumsum(sums, out=sums)
        total = sums[-1]
        ends = slice(*np.searchsorted(end, [at, at + _BLOCK]))
        codes[ends] += sums[end[ends] - at]
        starts = slice(*np.searchsorted(start, [at, at + _BLOCK]))
        codes[starts] -= sums[start[starts] - at]
    codes *= down[start % _BLOCK]
    codes *= np.array([pow(scale, -1, 1 << 64) for scale in scales], np.uint64)[start // _BLOCK]
    return mix(codes + (end - start).astype(np.uint64))


def mix(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit codes so that all bits depend on all bits."""
    codes = codes + np.uint64((seed * _WORD_STEP + _BYTE_STEP) % (1 << 64))
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def word_codes(words: Words) -> np.ndarray:
    """A 64-bit code for each word."""
    return _range_codes(words.data, words.start, words.end, _BYTE_STEP, 1)


def run_codes(codes: np.ndarray, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Codes of the runs of ``length`` words that begin at the words ``start``; runs' starts and ends must ascend."""
    return _range_codes(codes, start, start + length, _WORD_STEP)


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """First word of every run of ``length`` words that lies within one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    return ranges(first[:-1], counts)


def ranges(start: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start[i], start[i] + 1, ...`` with ``counts[i]`` numbers for each ``i``, one after the other."""
    total = np.cumsum(counts)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(start - total + counts, counts)


def covered(starts: np.ndarray, lengths: int | np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` words lie in any of the runs at ``starts``."""
    edges = np.bincount(starts, minlength=count + 1) - np.bincount(starts + lengths, minlength=count + 1)
    return np.cumsum(edges[:count]) > 0
