"""MinHash fingerprints of documents, and near copies found by them.

A fingerprint holds, for each of ``PERMUTATIONS`` random orders of all shingles, 16 bits of the first
shingle that the text has. Two fingerprints agree in as large a part as the texts share of their shingles.
Bands of a few values each bring likely copies together, and the texts' shingles then decide.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlang.llm.keys import choose_rows, key_filter
from feedlang.llm.similarity_join import (
    Sets,
    distinct_tokens,
    link_groups,
    shared_tokens,
    shingle_sets,
    smallest_ids,
)
from feedlang.llm.words import pieces
from feedlang.storage import materialize

PERMUTATIONS = 128
SHINGLE_WORDS = 5
COPY_PERCENT = 80
BANDS, BAND_VALUES = 25, 5

_draw = np.random.default_rng(1)
_FACTORS = _draw.integers(0, 1 << 31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, PERMUTATIONS, np.uint32)
_ROWS = 2048


def signatures(sets: Sets) -> np.ndarray:
    """Fingerprint values of each set, one row a set. All sets without shingles have the same."""
    codes = (sets.codes >> np.uint64(32)).astype(np.uint32)
    least = np.full((len(sets.names), PERMUTATIONS), 0xFFFFFFFF, np.uint32)
    for row, (start, end) in enumerate(zip(sets.first[:-1].tolist(), sets.first[1:].tolist(), strict=True)):
        for at in range(start, end, _ROWS):
            order = codes[at : min(end, at + _ROWS), None] * _FACTORS + _SHIFTS
            np.minimum(least[row], order.min(axis=0), out=least[row])
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def compare_texts(texts: pa.Array, *others: pa.Array) -> list[pa.Array]:
    """The fingerprint of each of ``texts`` (null: empty), a code of its set of shingles or null without words, and the
    set's size. Then for each column of ``others`` its texts' fingerprints, and how like they are to the first column's.

    Equal texts are worked on once.
    """
    rows = len(texts)
    known = pc.fill_null(pa.concat_arrays([column.cast(pa.string()) for column in (texts, *others)]), "").dictionary_encode()
    sets, which = shingle_sets(known.dictionary, SHINGLE_WORDS), known.indices.to_numpy()
    own, *rest = signatures(sets)[which].reshape(1 + len(others), rows, PERMUTATIONS)
    sizes = sets.sizes()[which[:rows]].astype(np.int32)
    made = [_binary(own), pa.array(sets.names[which[:rows]], mask=sizes == 0), pa.array(sizes)]
    for other in rest:
        made += [_binary(other), pa.array((own == other).mean(axis=1))]
    return made


def add_fingerprints(docs: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """Add ``fingerprint`` of ``text`` (null: empty), ``shingle_set``, a code of its set of shingles or null without
    words, and the set's ``size``.

    Each text column X of ``others`` adds ``X_fingerprint`` and ``near_X``: how like the two fingerprints are, from
    0 to 1.
    """
    added = {"fingerprint": "binary", "shingle_set": "long", "size": "int"}
    for name in others:
        added |= {f"{name}_fingerprint": "binary", f"near_{name}": "double"}
    docs = docs.drop(*added)
    columns = docs.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            made = compare_texts(*(piece.column(name) for name in ["text", *others]))
            yield pa.RecordBatch.from_arrays([*map(piece.column, columns), *made], [*columns, *added])

    schema = docs.selectExpr("*", *(f"cast(null as {kind}) as {name}" for name, kind in added.items()))
    return docs.mapInArrow(add, schema.limit(0).schema)


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def band_rows(marked: DataFrame) -> DataFrame:
    """A row for each band of each fingerprint in ``marked``; texts without words have none."""
    width = 2 * BAND_VALUES
    bands = [F.xxhash64(F.lit(band), F.substring("fingerprint", 1 + band * width, width)) for band in range(BANDS)]
    return marked.where("shingle_set is not null").select(
        F.explode(F.array(*bands)).alias("token"),
        F.col("shingle_set").alias("name"),
        "size",
        F.lit(0).alias("place"),
        "doc_id",
    )


def near_copies(docs: DataFrame, marked: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and ``copy_group``, the smallest id among the documents that are near copies of each other.

    Texts that share a band are near copies when they have at least ``COPY_PERCENT`` percent of their
    shingles in common; copies of copies belong to the same group. ``marked`` is a written table of ``docs`` with
    their fingerprints, if there is one already.
    """
    if marked is None:
        marked = materialize(add_fingerprints(docs.select("doc_id", "text")).drop("text"), "fingerprints")
    members = marked.select("doc_id", F.col("shingle_set").alias("name"))
    reps = members.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("doc_id"))
    bands = band_rows(marked)
    tokens = materialize(distinct_tokens(choose_rows(bands, "token", key_filter(shared_tokens(bands)))), "bands")
    roots = link_groups(tokens, docs, reps, SHINGLE_WORDS, COPY_PERCENT)
    return smallest_ids(members, roots).select("doc_id", F.col("component_id").alias("copy_group"))


def add_copy_groups(marked: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``copy_group`` to the rows of ``marked``, a written table of ``docs`` with their fingerprints.

    Most documents are alone in their group, so only the others' rows are joined.
    """
    marked_rows = marked.drop("copy_group")
    groups = materialize(near_copies(docs, marked).where("copy_group < doc_id").distinct(), "groups")
    grouped = key_filter(groups.select("doc_id"))
    alone = choose_rows(marked_rows, "doc_id", grouped, found=False).withColumn("copy_group", F.col("doc_id"))
    others = choose_rows(marked_rows, "doc_id", grouped).join(groups, "doc_id", "left")
    return alone.unionByName(others.withColumn("copy_group", F.coalesce("copy_group", "doc_id")))
