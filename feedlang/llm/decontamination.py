"""Benchmark passages in documents, found by multi-pattern search over words.

The patterns are runs of words. A table of shifts, indexed by a hash of two neighbouring words, says how
far the search may move on because no pattern can end sooner. Where the shift is zero, the hash selects a
bucket of patterns that end in these two words, and the words themselves are compared one by one.
Many places are searched at once: each step moves all of them on by their own shifts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.llm.columns import keeping_own
from feedlang.llm.words import (
    ALPHANUMERIC,
    Words,
    covered,
    pieces,
    ranges,
    split_words,
    window_starts,
    word_codes,
)

WINDOW = 13
BLOCK_BYTES = 32 << 20
"""Text of the benchmark items that are searched for, and broadcast, together."""

_SHIFT_BITS = 20
_STRIDE = 256


class Patterns(NamedTuple):
    """Runs of ``length`` words that begin at the words ``start`` of ``words``; ``item`` tells whose they are."""

    length: int
    words: Words
    codes: np.ndarray
    start: np.ndarray
    item: np.ndarray
    shift: np.ndarray
    bucket: np.ndarray


def _pair_hash(codes: np.ndarray, last: np.ndarray, block: int) -> np.ndarray:
    """Hash of the ``block`` words that end with the word ``last``."""
    value = codes[last]
    if block > 1:
        value = value + codes[last - 1] * np.uint64(0x9E3779B97F4A7C15)
    return (value >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)


def build_patterns(texts: Sequence[str | None], window: int = WINDOW) -> list[Patterns]:
    """Search tables for all windows of ``texts``, one table per pattern length.

    A text of fewer than ``window`` words, but not none, is one shorter pattern.
    """
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    codes, counts = word_codes(words), words.counts()
    tables = []
    for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
        if length == window:
            start = window_starts(words.first, window)
        else:
            start = words.first[:-1][counts == length]
        block = min(2, length)
        shift = np.full(1 << _SHIFT_BITS, length - block + 1, np.int16)
        for rest in range(length - block, -1, -1):
            shift[_pair_hash(codes, start + length - 1 - rest, block)] = rest
        tail = _pair_hash(codes, start + length - 1, block)
        order = np.argsort(tail, kind="stable")
        start = start[order]
        item = np.searchsorted(words.first, start, side="right") - 1
        bucket = np.searchsorted(tail[order], np.arange((1 << _SHIFT_BITS) + 1))
        tables.append(Patterns(length, words, codes, start, item, shift, bucket))
    return tables


def search(words: Words, codes: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of ``patterns`` in ``words``: its first word and the pattern's number."""
    length, block = patterns.length, min(2, patterns.length)
    lasts = words.first[:-1] + length - 1
    sizes = np.maximum(words.first[1:] - lasts, 0)
    parts = -(-sizes // _STRIDE)
    text = np.repeat(np.arange(len(sizes)), parts)
    at = lasts[text] + _STRIDE * ranges(np.zeros(len(parts), np.int64), parts)
    stop = np.minimum(at + _STRIDE, words.first[1:][text])
    found = []
    while len(at):
        key = _pair_hash(codes, at, block)
        shift = patterns.shift[key]
        zero = shift == 0
        found.append((at[zero], key[zero]))
        at = at + np.maximum(shift, 1)
        more = at < stop
        at, stop = at[more], stop[more]
    last = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.int64)
    key = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.int64)
    many = patterns.bucket[key + 1] - patterns.bucket[key]
    pattern = ranges(patterns.bucket[key], many)
    start = np.repeat(last, many) - length + 1
    for place in range(length):
        same = codes[start + place] == patterns.codes[patterns.start[pattern] + place]
        start, pattern = start[same], pattern[same]
    same = _same_bytes(words, start, patterns, pattern)
    return start[same], pattern[same]


def _same_bytes(words: Words, start: np.ndarray, patterns: Patterns, pattern: np.ndarray) -> np.ndarray:
    """Whether the words that begin at ``start`` are those of ``pattern``, byte for byte."""
    length, own = patterns.length, patterns.words
    here = ranges(start, np.full(len(start), length))
    there = ranges(patterns.start[pattern], np.full(len(pattern), length))
    sizes = words.end[here] - words.start[here]
    equal = sizes == own.end[there] - own.start[there]
    here, there, sizes_equal = here[equal], there[equal], sizes[equal]
    differ = words.data[ranges(words.start[here], sizes_equal)] != own.data[ranges(own.start[there], sizes_equal)]
    wrong = np.zeros(len(sizes), np.int64)
    wrong[~equal] = 1
    wrong[np.flatnonzero(equal)] = np.bincount(
        np.repeat(np.arange(len(here)), sizes_equal), weights=differ, minlength=len(here)
    )
    return wrong.reshape(-1, length).sum(axis=1) == 0


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each document what it shares with the benchmark ``items`` (item_id, text).

    ``n_words``: words of the lower-cased text; ``n_hit``: words inside any occurrence of an item's window;
    ``item_ids``: ids of the items with such windows, as sorted strings. A null text has no words, an item
    without words is never found, and an item without an id counts as a hit but isn't listed. Items are
    broadcast in blocks of about ``BLOCK_BYTES``, which each task goes through one after the other.
    """
    context = docs.sparkSession.sparkContext
    items = items.select(F.col("item_id").cast("string"), "text").where(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES) or 1
    blocks = []
    for number in range(count):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == number).distinct().collect()
        tables = build_patterns([row["text"] for row in rows], window)
        blocks.append(context.broadcast(([row["item_id"] for row in rows], tables)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"), ALPHANUMERIC, lower=True)
            codes, owner = word_codes(words), words.owner()
            hit = np.zeros(len(codes), bool)
            names: list[set[str]] = [set() for _ in range(piece.num_rows)]
            for block in blocks:
                ids, tables = block.value
                for patterns in tables:
                    start, pattern = search(words, codes, patterns)
                    hit |= covered(start, patterns.length, len(codes))
                    pairs = np.unique(np.stack([owner[start], patterns.item[pattern]]), axis=1)
                    for doc, item in pairs.T.tolist():
                        if ids[item] is not None:
                            names[doc].add(ids[item])
            added = {
                "n_words": pa.array(words.counts(), pa.int64()),
                "n_hit": pa.array(np.bincount(owner[hit], minlength=piece.num_rows), pa.int64()),
                "item_ids": pa.array([sorted(found) for found in names], pa.list_(pa.string())),
            }
            kept = [name for name in piece.schema.names if name not in added]
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(name) for name in kept), *added.values()], names=[*kept, *added]
            )

    added = ["n_words long", "n_hit long", "item_ids array<string>"]
    kept = docs.drop("n_words", "n_hit", "item_ids")
    schema = kept.limit(0).selectExpr("*", *(f"cast(null as {c.split()[1]}) as {c.split()[0]}" for c in added)).schema
    return kept.mapInArrow(mark, schema)


def is_contaminated() -> Column:
    """Whether at least one word in twenty, and at least one, is a hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold benchmark passages in at least one word of twenty."""
    added = ["n_words", "n_hit", "item_ids"]
    return keeping_own(docs, added, lambda own: find_contamination(own, items).where(~is_contaminated()))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the words and the benchmark items it shares, and whether it is contaminated."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
