"""Passages that an earlier document holds already, found and removed word by word.

A passage is repeated when a window of ``WINDOW`` consecutive words also starts in a document with a smaller
id. Windows are far too many to shuffle, so they are narrowed down twice. Of equal texts only the first
takes part; the others are repeats from end to end. And equal windows choose the same anchor, the run of
``ANCHOR`` words with the smallest code inside them, so only windows whose anchor occurs in several
documents can be repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.llm.columns import keeping_own
from feedlang.llm.keys import key_filter, maybe_in
from feedlang.llm.words import Words, covered, pieces, run_codes, split_words, window_starts, word_codes
from feedlang.storage import materialize

WINDOW = 13
ANCHOR = 5


def window_anchors(words: Words, codes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window within one text, and the code of the window's anchor."""
    starts = window_starts(words.first, window)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    least = run_codes(codes, np.arange(len(codes) - anchor + 1), anchor)
    span, reach = window - anchor + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    return starts, least[starts]


def _chosen(batches: Iterator[pa.RecordBatch], wanted: Broadcast, found: bool = True) -> Iterator[pa.RecordBatch]:
    """Rows whose ``doc_id`` may be in the set of ``wanted``, or all others, in pieces, so that no batch is copied whole."""
    for piece in pieces(batches, "text"):
        ids = piece.column("doc_id")
        known = maybe_in(wanted.value, ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(zero_copy_only=False)
        if (known == found).any():
            yield piece.filter(pa.array(known == found))


def anchors(docs: DataFrame, firsts: Broadcast, window: int) -> DataFrame:
    """The anchors of each document's windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _chosen(batches, firsts):
            words = split_words(piece.column("text"))
            starts, keys = window_anchors(words, word_codes(words), window, min(ANCHOR, window))
            owner = words.owner()[starts]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            ids = piece.column("doc_id").to_numpy()[owner[new]]
            yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), pa.array(ids)], ["key", "doc_id"])

    return docs.mapInArrow(find, "key long, doc_id long")


def windows(docs: DataFrame, firsts: Broadcast, shared: Broadcast, window: int) -> DataFrame:
    """The windows of each document whose anchors may be shared, with their first words' positions."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _chosen(batches, firsts):
            words = split_words(piece.column("text"))
            codes = word_codes(words)
            starts, keys = window_anchors(words, codes, window, min(ANCHOR, window))
            starts = starts[maybe_in(shared.value, keys)]
            owner = words.owner()[starts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(run_codes(codes, starts, window).view(np.int64)),
                    pa.array(piece.column("doc_id").to_numpy()[owner]),
                    pa.array((starts - words.first[owner]).astype(np.int32)),
                ],
                ["key", "doc_id", "start"],
            )

    return docs.mapInArrow(find, "key long, doc_id long, start int")


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``starts``, the first words of its windows that a document with a smaller id has too.

    ``starts`` is null where the whole text is that of a document with a smaller id. Documents without such
    windows, and those without an id, have no row.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    texts = docs.select("doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    first = texts.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = texts.join(first.where("first < last"), ["a", "b"]).where("doc_id > first")
    firsts = key_filter(first.select("first"))

    def shared_by_documents(keys: DataFrame) -> DataFrame:
        ends = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        return ends.where("first < last").select("key", "first")

    shared = key_filter(shared_by_documents(anchors(docs, firsts, window)).select("key"))
    candidates = windows(docs, firsts, shared, window)
    repeated = shared_by_documents(candidates)
    starts = (
        candidates.join(repeated, "key")
        .where("doc_id > first")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )
    return starts.join(copies.select("doc_id", F.lit(True).alias("copy")).distinct(), "doc_id", "full").select(
        "doc_id", F.when(F.col("copy").isNull(), F.col("starts")).alias("starts")
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept``, the words left joined by single spaces, to ``docs``.

    Every word inside a window that also starts in a document with a smaller id is removed. ``kept`` is null
    where no word was removed. Rows with the same id are one document whose windows don't repeat each other.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    repeats = materialize(repeated_windows(docs, window), "repeats")
    touched = key_filter(repeats.select("doc_id"))
    columns = docs.columns
    schema = docs.selectExpr("*", "0L as n_words", "0L as n_removed", "'' as kept").limit(0).schema
    for field in schema:
        field.nullable = True

    def finish(piece: pa.RecordBatch, words: Words, removed: np.ndarray) -> pa.RecordBatch:
        gone = np.bincount(words.owner()[removed], minlength=piece.num_rows)
        kept: list[bytes | None] = []
        for row, (start, end) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            left = np.flatnonzero(~removed[start:end]) + start
            spans = zip(words.start[left].tolist(), words.end[left].tolist(), strict=True)
            data = words.data
            kept.append(b" ".join(data[a:b].tobytes() for a, b in spans) if gone[row] else None)
        added = [pa.array(words.counts()), pa.array(gone), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(
            [*(piece.column(name) for name in columns), *added], [*columns, "n_words", "n_removed", "kept"]
        )

    def keep_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _chosen(batches, touched, found=False):
            words = split_words(piece.column("text"))
            yield finish(piece, words, np.zeros(len(words.start), bool))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"))
            counts = words.counts()
            removed = np.zeros(len(words.start), bool)
            starts, listed = piece.column("_starts"), piece.column("_listed").to_pylist()
            for row in range(piece.num_rows):
                if not listed[row] or counts[row] < window:
                    continue
                part = slice(words.first[row], words.first[row + 1])
                if not starts[row].is_valid:
                    removed[part] = True
                else:
                    own = starts[row].values.to_numpy()
                    removed[part] = covered(own[own <= counts[row] - window], window, int(counts[row]))
            yield finish(piece, words, removed)

    listed = repeats.select("doc_id", F.col("starts").alias("_starts"), F.lit(True).alias("_listed"))
    changed = docs.mapInArrow(lambda batches: _chosen(batches, touched), docs.schema).join(listed, "doc_id", "left")
    changed = changed.select(*columns, "_starts", "_listed").mapInArrow(cut, schema)
    return docs.mapInArrow(keep_whole, schema).union(changed)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; a document that is left without words goes.

    A column ``n_chars``, if there is one, follows the texts.
    """

    def cut(own: DataFrame) -> DataFrame:
        texts = {"text": F.coalesce("kept", "text")}
        if "n_chars" in own.columns:
            length = F.char_length("kept").cast(own.schema["n_chars"].dataType)
            texts["n_chars"] = F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(length)
        return remove_repeats(own).where("n_removed = 0 or n_removed < n_words").withColumns(texts)

    return keeping_own(docs, ["n_words", "n_removed", "kept"], cut)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its words, how many of them repeat a smaller document, and a digest of the others."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"))
            digests = []
            for row, kept in enumerate(piece.column("kept").to_pylist()):
                if kept is None:
                    own = slice(words.first[row], words.first[row + 1])
                    spans = zip(words.start[own].tolist(), words.end[own].tolist(), strict=True)
                    kept = b" ".join(words.data[a:b].tobytes() for a, b in spans)
                digests.append(hashlib.sha256(kept if isinstance(kept, bytes) else kept.encode()).hexdigest())
            yield piece.select(["doc_id", "n_words", "n_removed"]).append_column("kept_sha256", pa.array(digests))

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
