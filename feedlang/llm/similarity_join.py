"""Documents linked by the Jaccard similarity of their word shingles.

Most documents are like no other. Under a hashed order of all shingles, a set must have a good part of its first
ones in common with other sets if any is similar to it; those that don't are left out from the start.

Similar sets must share a token among the first few of any common order of all tokens. Candidates are the
pairs that do so under an order that puts frequent shingles last. Their first tokens under other orders, which
have nothing to do with frequency, must then agree as far as similar sets' do. Only pairs that pass every order
are compared in full. Documents with equal sets are one node from the start.

A group of many similar documents isn't expanded into pairs. Each document is first compared with one
representative of the documents that it shares rare shingles with. Only pairs whose documents are still in
different components are then compared one by one, so no link between components is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlang.llm.components import connected_components
from feedlang.llm.keys import choose_rows, key_filter, maybe_in
from feedlang.llm.packing import pack, text_lengths, unpack
from feedlang.llm.words import mix, pieces, ranges, run_codes, split_words, word_codes
from feedlang.storage import materialize

SHINGLE_WORDS = 4
LINK_PERCENT = 85
COPY_WORDS, COPY_PERCENT = 5, 80
"""Documents that share so many percent of their runs of so many words are near copies."""
ORDERS = 3
"""Orders whose prefixes must agree before a pair is compared in full: one by frequency, the others hashed."""

SKETCH_PERCENT = 15
"""So many percent of a set's tokens are in its sketch besides as many as a similar set may lack."""

TOKENS = "token long, name long, size int, place int, doc_id long"
"""A token of a set, the set's name and size, the token's place in the prefix, and a document with the set."""

_COUNTERS = 1 << 22
_BLOCKS = 64
_SKETCH_BLOCKS, _SKETCH_TOKENS = 1 << 10, 1 << 20


class Sets(NamedTuple):
    """Sets of shingle codes: set ``i`` is ``codes[first[i]:first[i + 1]]``, ascending; ``names`` is a code for each."""

    codes: np.ndarray
    first: np.ndarray
    names: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.first)


def shingle_sets(texts: pa.Array, size: int) -> Sets:
    """Distinct runs of ``size`` words of each lower-cased text; of a shorter text, all its words as one run."""
    words = split_words(texts, lower=True)
    counts = words.counts()
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    codes = run_codes(word_codes(words), ranges(words.first[:-1], runs), np.repeat(np.minimum(counts, size), runs))
    parts = [np.unique(part) for part in np.split(codes, np.cumsum(runs)[:-1])] if len(runs) else []
    first = np.concatenate([[0], np.cumsum([len(part) for part in parts])]).astype(np.int64)
    codes = np.concatenate([np.zeros(0, np.uint64), *parts])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes, 1), dtype=np.uint64)])
    return Sets(codes, first, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64))


def prefix_length(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many first tokens two sets must share one of, if they are similar."""
    return size + (-percent * size // 100) + 1


def prefix(codes: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The first tokens of a set when frequent ones come last, and equally frequent ones as hashed."""
    keys = mix(codes, 2) >> np.uint64(16)
    keys |= ranks[codes & np.uint64(len(ranks) - 1)].astype(np.uint64) << np.uint64(48)
    return codes[np.argsort(keys)[: prefix_length(len(codes), percent)]]


def hashed_prefix(codes: np.ndarray, order: int, percent: int) -> np.ndarray:
    """Places, rising, of the first tokens of a set under the hashed order number ``order``.

    Places have 32 bits, so different tokens may share one.
    """
    places = (mix(codes, order + 2) >> np.uint64(32)).astype(np.uint32)
    return np.sort(places)[: prefix_length(len(codes), percent)]


def agree(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int, percent: int) -> bool:
    """Whether sets with these hashed prefixes can be similar.

    Up to the place where the first of the prefixes ends, all common tokens are in both. After it, the smaller rest
    may be common at most. A place that two tokens share makes more pairs pass, never fewer.
    """
    end = min(a[-1], b[-1])
    a, b = a[: np.searchsorted(a, end)], b[: np.searchsorted(b, end)]
    most = int(np.isin(a, b).sum()) + min(size_a - len(a), size_b - len(b))
    return (100 + percent) * most >= percent * (size_a + size_b)


def surely_common(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many tokens of its sketch a set has in common with every similar set that is not smaller."""
    return np.minimum(-(-percent * size // 100), SKETCH_PERCENT * size // 100 + 1)


def least_common(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many tokens the sketches of a set and of any similar set have in common, at least.

    A similar set has at least ``percent`` percent of the set's size.
    """
    return surely_common(-(-percent * size // 100), percent)


def sketch(codes: np.ndarray, percent: int) -> np.ndarray:
    """Places, rising, of the first tokens of a set under one more hashed order. Places have 42 bits."""
    length = prefix_length(len(codes), percent) - 1 + surely_common(len(codes), percent)
    return np.sort(mix(codes, ORDERS + 2))[:length] >> np.uint64(22)


def chosen_pieces(batches: Iterator[pa.RecordBatch], wanted: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Pieces of the documents whose ids may be in ``wanted``, null ids as 0; without it, of all."""
    for batch in batches:
        if wanted is not None:
            batch = batch.filter(pa.array(maybe_in(wanted.value, batch.column("doc_id").fill_null(0).to_numpy())))
        yield from pieces(iter([batch]), "text")


def name_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's set: its name, null without words, its size, and ``needed``, what ``least_common`` says of it."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            sets = shingle_sets(piece.column("text"), size)
            sizes = sets.sizes()
            columns = [pa.array(sets.names, mask=sizes == 0), pa.array(sizes), pa.array(least_common(sizes, percent))]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *columns], ["doc_id", "name", "size", "needed"])

    return docs.select("doc_id", "text").mapInArrow(name, "doc_id long, name long, size long, needed long")


def documents_like_others(docs: DataFrame, reps: DataFrame, size: int, percent: int) -> Broadcast:
    """A filter for the documents in ``reps`` whose sets may be similar to another set, null ids as 0.

    Sketches are shipped in blocks of places: rising places as steps, and the documents they are of. Bytes of equal
    weight stand together, so that the shuffle's compression takes out the high ones.
    """
    first = key_filter(reps.select(F.coalesce("doc_id", F.lit(0))))

    def deal(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        places, ids = (np.concatenate(part) for part in zip(*held, strict=True))
        order = np.argsort(places)
        places, ids = places[order], ids[order]
        ends = np.searchsorted(places, np.arange(_SKETCH_BLOCKS + 1, dtype=np.uint64) << np.uint64(32))
        rows = [
            (block, _by_weight(np.diff(places[start:end].astype(np.uint32), prepend=np.uint32(0))), _by_weight(ids[start:end]))
            for block, (start, end) in enumerate(zip(ends[:-1], ends[1:], strict=True))
            if end > start
        ]
        kinds = (pa.int32(), pa.binary(), pa.binary())
        columns = [pa.array([row[at] for row in rows], kind) for at, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays(columns, ["block", "steps", "ids"])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for piece in chosen_pieces(batches, first):
            sets = shingle_sets(piece.column("text"), size)
            parts = [sketch(sets.codes[start:end], percent) for start, end in zip(sets.first[:-1], sets.first[1:], strict=True)]
            ids = piece.column("doc_id").fill_null(0).to_numpy()
            held.append((np.concatenate(parts), np.repeat(ids, [len(part) for part in parts])))
            count += len(held[-1][0])
            if count >= _SKETCH_TOKENS:
                yield deal(held)
                held, count = [], 0
        if held:
            yield deal(held)

    def count_common(block: pa.Table) -> pa.Table:
        steps = (_from_weights(part.as_buffer(), np.uint32) for part in block.column("steps"))
        places = np.concatenate([np.cumsum(part, dtype=np.uint32) for part in steps])
        ids = np.concatenate([_from_weights(part.as_buffer(), np.int64) for part in block.column("ids")])
        order = np.argsort(places)
        places, ids = places[order], ids[order]
        starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        several = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
        found, common = np.unique(ids[np.repeat(several, np.diff(starts, append=len(ids)))], return_counts=True)
        return pa.table({"doc_id": found, "common": common})

    blocks = docs.select("doc_id", "text").mapInArrow(draw, "block int, steps binary, ids binary")
    counts = blocks.groupBy("block").applyInArrow(count_common, "doc_id long, common long")
    needed = reps.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "needed")
    common = counts.groupBy("doc_id").agg(F.sum("common").alias("common"))
    return key_filter(common.join(needed, "doc_id").where("common >= needed").select("doc_id"))


def _by_weight(values: np.ndarray) -> bytes:
    """The lowest bytes of all ``values``, then the second lowest, and so on."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_weights(data: pa.Buffer, kind: type) -> np.ndarray:
    """The values that ``_by_weight`` has taken apart."""
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).reshape(-1)


def describe_sets(docs: DataFrame, size: int, percent: int, wanted: Broadcast | None = None) -> DataFrame:
    """One row per document with its set's name, size and hashed prefixes, and rows with counts of hashed shingles.

    With ``wanted``, only documents that it may hold are described and counted. The counts are in ``_BLOCKS`` packed
    blocks per task, in the column ``counts``, which is null in documents' rows.
    """
    names = ["doc_id", "name", "size", "prefixes", "block", "counts"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_COUNTERS, np.uint32)
        for piece in chosen_pieces(batches, wanted):
            sets = shingle_sets(piece.column("text"), size)
            np.add.at(counters, (sets.codes & np.uint64(_COUNTERS - 1)).astype(np.int64), 1)
            own = [sets.codes[start:end] for start, end in zip(sets.first[:-1], sets.first[1:], strict=True)]
            prefixes = [b"".join(hashed_prefix(codes, order, percent) for order in range(1, ORDERS)) for codes in own]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(sets.names, mask=sets.sizes() == 0),
                    pa.array(sets.sizes()),
                    pa.array(prefixes, pa.binary()),
                    pa.nulls(piece.num_rows, pa.int32()),
                    pa.nulls(piece.num_rows, pa.binary()),
                ],
                names,
            )
        packed = [zlib.compress(part.tobytes(), 1) for part in np.split(counters, _BLOCKS)]
        none = pa.nulls(_BLOCKS, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.nulls(_BLOCKS, pa.binary()), pa.array(range(_BLOCKS), pa.int32()), pa.array(packed, pa.binary())],
            names,
        )

    schema = "doc_id long, name long, size long, prefixes binary, block int, counts binary"
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def frequency_ranks(described: DataFrame) -> np.ndarray:
    """For each hashed shingle a rank that grows with its count.

    Shingles that share a counter share a rank. That makes an order less useful, but any order is right.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                part = np.frombuffer(zlib.decompress(counts), np.uint32)
                total[block] = total.get(block, 0) + part.astype(np.int64)
        ranks = [np.round(64 * np.log2(1 + part)).astype(np.uint16).tobytes() for part in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(ranks, pa.binary())], ["block", "ranks"])

    blocks = described.where("block is not null").select("block", "counts").repartition(_BLOCKS // 4, "block")
    ranks = np.zeros((_BLOCKS, _COUNTERS // _BLOCKS), np.uint16)
    for row in blocks.mapInArrow(add, "block int, ranks binary").toLocalIterator():
        ranks[row["block"]] = np.frombuffer(row["ranks"], np.uint16)
    return ranks.reshape(-1)


def prefix_tokens(
    docs: DataFrame,
    size: int,
    percent: int,
    ranks: Broadcast,
    shared: Broadcast | None = None,
    wanted: Broadcast | None = None,
) -> DataFrame:
    """Rows of each document's set and a token of its prefix.

    With ``shared``, only tokens that it may hold; with ``wanted``, only documents that it may hold.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chosen_pieces(batches, wanted):
            sets = shingle_sets(piece.column("text"), size)
            parts = [
                prefix(sets.codes[start:end], ranks.value, percent) if end > start else sets.codes[:0]
                for start, end in zip(sets.first[:-1], sets.first[1:], strict=True)
            ]
            lengths = np.array([len(part) for part in parts])
            token = np.concatenate(parts).view(np.int64)
            place = ranges(np.zeros(len(lengths), np.int64), lengths)
            row = np.repeat(np.arange(len(lengths)), lengths)
            if shared is not None:
                kept = maybe_in(shared.value, token)
                token, place, row = token[kept], place[kept], row[kept]
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.array(x) for x in (token, sets.names[row], sets.sizes()[row].astype(np.int32), place.astype(np.int32))),
                    piece.column("doc_id").take(pa.array(row)),
                ],
                ["token", "name", "size", "place", "doc_id"],
            )

    return docs.select("doc_id", "text").mapInArrow(tokens, TOKENS)


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether sets that share a token at these places of their prefixes, and none before, can be similar."""
    size_a, size_b = F.col(f"{a}.size").cast("long"), F.col(f"{b}.size").cast("long")
    most = 1 + F.least(size_a - F.col(f"{a}.place") - 1, size_b - F.col(f"{b}.place") - 1)
    return (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)) & (
        (100 + percent) * most >= percent * (size_a + size_b)
    )


def filter_pairs(pairs: DataFrame, described: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """Of the ``pairs`` (a, b) of set names, those that can be similar by their prefixes under every hashed order."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("prefixes_a", "prefixes_b", "size_a", "size_b")), strict=True)
            passed = []
            for one, other, *sizes in rows:
                x, y = (np.frombuffer(side, np.uint32).reshape(ORDERS - 1, -1) for side in (one, other))
                passed.append(all(agree(a, b, *sizes, percent) for a, b in zip(x, y, strict=True)))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    rows = described.where("name is not null").select("doc_id", "name", "size", "prefixes")
    sets = materialize(choose_rows(rows, "doc_id", _documents_of(pairs, reps)).drop("doc_id"), "prefixes")
    both = pairs.join(sets.toDF("a", "size_a", "prefixes_a"), "a").join(sets.toDF("b", "size_b", "prefixes_b"), "b")
    return materialize(both.mapInArrow(choose, "a long, b long"), "pairs")


def _documents_of(pairs: DataFrame, reps: DataFrame) -> Broadcast:
    """A filter for the documents that stand for the sets in ``pairs``, null ids as 0.

    The few other documents that it lets through repeat a set or find no pair, which changes no link.
    """
    return _documents_with(pairs.select(F.col("a").alias("name")).union(pairs.select("b")), reps)


def _documents_with(names: DataFrame, reps: DataFrame) -> Broadcast:
    """A filter for the documents that stand for the sets ``names``, null ids as 0."""
    return key_filter(names.distinct().join(reps, "name").select(F.coalesce("doc_id", F.lit(0))))


def verify(
    pairs: DataFrame, docs: DataFrame, reps: DataFrame, size: int, percent: int, described: DataFrame | None
) -> DataFrame:
    """Of the ``pairs`` (a, b) of set names, those that are similar. ``reps`` has a document for each set.

    With ``described``, only pairs that pass the hashed orders are compared in full.
    """
    pairs = materialize(pairs, "pairs")
    if described is not None:
        pairs = filter_pairs(pairs, described, reps, percent)
    wanted = _documents_of(pairs, reps)

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chosen_pieces(batches, wanted):
            names = shingle_sets(piece.column("text"), size).names
            yield pa.RecordBatch.from_arrays([pa.array(names), pack(piece.column("text"))], ["name", "packed"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "packed_a", lengths=text_lengths):
            known = pa.concat_arrays([piece.column("packed_a"), piece.column("packed_b")]).dictionary_encode()
            sets = shingle_sets(unpack(known.dictionary), size)
            similar = []
            for sides in known.indices.to_numpy().reshape(2, -1).T:
                x, y = (sets.codes[sets.first[side] : sets.first[side + 1]] for side in sides)
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield piece.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    # Compressed texts take a third of the bytes that their shingles' codes take.
    sets = materialize(docs.select("doc_id", "text").mapInArrow(load, "name long, packed binary"), "sets")
    both = pairs.join(sets.toDF("a", "packed_a"), "a").join(sets.toDF("b", "packed_b"), "b")
    return materialize(both.mapInArrow(compare, "a long, b long"), "links")


def link_groups(
    tokens: DataFrame, docs: DataFrame, reps: DataFrame, size: int, percent: int, described: DataFrame | None = None
) -> DataFrame:
    """Components (node, root) of the sets that are similar and share a token in ``tokens``.

    The representative of a token is its document with the smallest id: copies are likelier to come later.
    With ``described``, ``tokens`` are the sets' prefixes. Without, a token may be common to many sets that are
    nearly similar, so those that a representative leaves apart are then paired by their prefixes.
    """
    own = F.struct("doc_id", "name", "size", "place")
    same = Window.partitionBy("token")
    stars = (
        tokens.select(own.alias("x"), F.min(own).over(same).alias("y"))
        .where((F.col("x.name") != F.col("y.name")) & may_link("x", "y", percent))
        .groupBy(F.col("x.name").alias("a"), F.col("y.name").alias("b"))
        .count()
        .groupBy("a")
        .agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    )
    links = verify(stars, docs, reps, size, percent, described)

    roots = connected_components(links)
    placed = _tokens_of_several(tokens, roots)
    if described is None:
        wanted = _documents_with(placed.select("name"), reps)
        docs = materialize(choose_rows(docs.select("doc_id", "text"), "doc_id", wanted), "documents")
        described = materialize(describe_sets(docs, size, percent), "described")
        placed = _tokens_of_several(shared_prefixes(docs, size, percent, described), roots)
    rest = (
        placed.alias("x")
        .join(placed.alias("y"), "token")
        .where((F.col("x.name") < F.col("y.name")) & (F.col("x.root") != F.col("y.root")) & may_link("x", "y", percent))
        .select(F.col("x.name").alias("a"), F.col("y.name").alias("b"))
        .distinct()
    )
    return connected_components(links.union(verify(rest, docs, reps, size, percent, described)))


def _tokens_of_several(tokens: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``tokens`` that sets of several components have, with the ``root`` of each set."""
    same = Window.partitionBy("token")
    placed = tokens.join(roots.withColumnRenamed("node", "name"), "name", "left")
    placed = placed.withColumn("root", F.coalesce("root", "name"))
    ends = {"low": F.min("root").over(same), "high": F.max("root").over(same)}
    return materialize(placed.withColumns(ends).where("low < high").drop("low", "high"), "tokens")


def shared_prefixes(
    docs: DataFrame, size: int, percent: int, described: DataFrame, wanted: Broadcast | None = None
) -> DataFrame:
    """The tokens of the prefixes of all sets of ``docs``, but for most of those that only one set has.

    With ``wanted``, only of documents that it may hold.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(frequency_ranks(described))
    shared = key_filter(shared_tokens(prefix_tokens(docs, size, percent, ranks, wanted=wanted)))
    return materialize(distinct_tokens(prefix_tokens(docs, size, percent, ranks, shared, wanted)), "tokens")


def smallest_ids(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` of a component, to ``members`` (doc_id, name, ...).

    Documents with the same name share a component; one without a name is alone.
    """
    joined = members.join(roots.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    least = joined.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return joined.join(least, "root", "left").withColumn("component_id", F.coalesce("component_id", "doc_id")).drop("root")


def link_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = LINK_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to, of each of ``docs``.

    Two documents are linked when they share at least ``percent`` percent of all their shingles. One without
    words is linked with nothing. A null ``doc_id`` is the smallest only where no other is.
    """
    members = materialize(name_sets(docs, size, percent), "members")
    least = [F.min(column).alias(column) for column in ("doc_id", "needed")]
    reps = materialize(members.where("name is not null").groupBy("name").agg(*least), "representatives")
    wanted = documents_like_others(docs, reps, size, percent)
    described = materialize(describe_sets(docs, size, percent, wanted), "described")
    tokens = shared_prefixes(docs, size, percent, described, wanted)
    roots = link_groups(tokens, docs, reps, size, percent, described)
    return smallest_ids(members, roots).select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def distinct_tokens(tokens: DataFrame) -> DataFrame:
    """One row for each token of each set, with the smallest id of the documents that have it."""
    return tokens.groupBy("token", "name", "size", "place").agg(F.min("doc_id").alias("doc_id"))


def shared_tokens(tokens: DataFrame) -> DataFrame:
    """The tokens that several sets have."""
    ends = tokens.groupBy("token").agg(F.min("name").alias("least"), F.max("name").alias("most"))
    return ends.where("least < most").select("token")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies of a document of a smaller id, and copies of those."""
    linked = link_documents(docs, COPY_WORDS, COPY_PERCENT)
    dropped = linked.where("component_id < doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of every document, linked by at least 85 percent common runs of four words."""
    return link_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
