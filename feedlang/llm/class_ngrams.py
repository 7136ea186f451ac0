"""Texts scored by a class-based bigram language model.

The most frequent words are put into classes by exchange: word after word moves to the class that makes the
corpus likeliest. Every other word of the corpus then joins the class that its neighbours make likeliest. A
word's probability is that of its class after the previous word's class, times the word's share of its class.
All words that the corpus lacks count as one word of a tenth of an occurrence, with a class of its own. A text
ends with an end token, which is also what its first word follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlang.llm.words import pieces, split_words, word_codes
from feedlang.storage import materialize

CLASSES = 64
CLASSED_WORDS = 4096
"""So many of the most frequent words are put into classes by exchange."""
LOOKED_UP_WORDS = 1 << 17
"""So many of the most frequent words are looked up in tasks; the others' counts and classes are joined."""
EXCHANGE_PASSES = 8
UNSEEN = 0.1
"""Occurrences added to every word's count."""

_END = np.uint64(0x656E64)
_PRIOR = 10.0


class Model(NamedTuple):
    """Counts of the corpus, and the classes of its most frequent words.

    ``keys`` are the codes of the looked-up words, ascending, with their ``times`` and ``classes``. ``steps``
    counts how often each class follows each class. The last class is that of the end token, and the one before
    it that of words the corpus lacks.
    """

    keys: np.ndarray
    times: np.ndarray
    classes: np.ndarray
    steps: np.ndarray
    total: int
    distinct: int


def find(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Index of each code in the ascending ``keys``, or -1."""
    if not len(keys):
        return np.full(len(codes), -1)
    at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
    return np.where(keys[at] == codes, at, -1)


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the lower-cased texts' words, each text with an end token, and the text each belongs to."""
    words = split_words(texts, lower=True)
    codes = np.insert(word_codes(words), words.first[1:], _END)
    return codes, np.repeat(np.arange(len(texts)), words.counts() + 1)


def token_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Codes of the tokens of several texts at once, so that a word's occurrences can be counted together."""
    for piece in pieces(batches, "text", 8 << 20):
        yield np.concatenate([text_tokens(part.column("text"))[0] for part in pieces(iter([piece]), "text")])


def count_tokens(docs: DataFrame) -> DataFrame:
    """``key`` and ``times`` of every distinct token of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in token_codes(batches):
            keys, times = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["key", "times"])

    rows = docs.select("text").mapInArrow(count, "key long, times long")
    return materialize(rows.groupBy("key").agg(F.sum("times").alias("times")), "vocabulary")


def count_pairs(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """How often one of ``words``, or any other, follows another: their places ``one`` and ``two``, and ``times``."""
    order = np.argsort(words)
    shared = docs.sparkSession.sparkContext.broadcast((words[order], np.append(order, len(words))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, places = shared.value
        for codes in token_codes(batches):
            symbols = places[find(keys, codes)]
            pairs, times = np.unique(np.roll(symbols, 1) * len(places) + symbols, return_counts=True)
            one, two = (pa.array(side.astype(np.int32)) for side in np.divmod(pairs, len(places)))
            yield pa.RecordBatch.from_arrays([one, two, pa.array(times)], ["one", "two", "times"])

    rows = docs.select("text").mapInArrow(count, "one int, two int, times long")
    return materialize(rows.groupBy("one", "two").agg(F.sum("times").alias("times")), "pairs")


def neighbour_classes(pairs: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word, how often it follows and how often it precedes a word of each class."""
    shared = pairs.sparkSession.sparkContext.broadcast(classes)
    count = int(classes.max()) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * len(shared.value) * count)
        for batch in batches:
            one, two, times = (column.to_numpy() for column in batch.columns)
            after = two.astype(np.int64) * count + shared.value[one]
            before = (len(shared.value) + one.astype(np.int64)) * count + shared.value[two]
            sums += np.bincount(np.concatenate([after, before]), np.concatenate([times, times]), len(sums))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at].astype(np.int64))], ["at", "times"])

    rows = pairs.mapInArrow(add, "at long, times long").groupBy("at").agg(F.sum("times").alias("times")).toPandas()
    table = np.zeros(2 * len(classes) * count)
    table[rows["at"].to_numpy(np.int64)] = rows["times"].to_numpy(float)
    after, before = table.reshape(2, len(classes), count)
    return after, before


def exchange(classes: np.ndarray, after: np.ndarray, before: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """One pass over all words but the ``fixed``: each moves to the class that makes the corpus likeliest.

    The neighbours' classes are those at the start of the pass.
    """
    classes, count = classes.copy(), after.shape[1]
    steps = np.zeros((count, count))
    np.add.at(steps, classes, before)
    free = np.setdiff1d(np.arange(count), classes[fixed])

    def weight(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for word in np.setdiff1d(np.arange(len(classes)), fixed):
        own = classes[word]
        steps[own] -= before[word]
        steps[:, own] -= after[word]
        np.maximum(steps, 0, out=steps)
        gain = (weight(steps + before[word]) - weight(steps)).sum(axis=1)
        gain += (weight(steps + after[word][:, None]) - weight(steps)).sum(axis=0)
        for side, size in ((steps.sum(axis=1), before[word].sum()), (steps.sum(axis=0), after[word].sum())):
            gain -= weight(side + size) - weight(side)
        classes[word] = own = free[gain[free].argmax()]
        steps[own] += before[word]
        steps[:, own] += after[word]
    return classes


def chances(steps: np.ndarray) -> np.ndarray:
    """Probability of each class after each class, drawn towards the classes' shares of the corpus."""
    share = steps.sum(axis=0) + 1
    share /= share.sum()
    return (steps + _PRIOR * share) / (steps.sum(axis=1, keepdims=True) + _PRIOR)


def classify_others(docs: DataFrame, words: np.ndarray, classes: np.ndarray, steps: np.ndarray) -> DataFrame:
    """``key``, ``times`` and ``class`` of every word of ``docs`` that is not one of ``words``.

    Its class is the likeliest between the classes of the words around it. ``classes`` are those of ``words``
    and, as the last, of all others; ``steps`` counts how often they follow each other.
    """
    order = np.argsort(words)
    shared = docs.sparkSession.sparkContext.broadcast((words[order], np.append(classes[:-1][order], classes[-1])))
    size, free = len(steps), len(steps) - 2
    logs = np.log(chances(steps))
    weights = np.concatenate([logs[:, :free] - np.log(np.maximum(steps.sum(axis=0)[:free], 1)), logs[:free].T])

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, classes = shared.value
        for codes in token_codes(batches):
            found = find(keys, codes)
            own, at = classes[found], np.flatnonzero(found < 0)
            around = own[at - 1] * size + own[at + 1]
            order = np.lexsort([around, codes[at]])
            key, around = codes[at][order], around[order]
            first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (around[1:] != around[:-1]))[: len(key)])
            times = np.diff(first, append=len(key)).astype(np.int64)
            columns = [pa.array(key[first].view(np.int64)), pa.array(around[first].astype(np.int32)), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "around", "times"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            rows, (around, times) = pc.list_parent_indices(near).to_numpy(), (side.to_numpy() for side in near.flatten().flatten())
            sides = np.concatenate([around // size, size + around % size]) + np.tile(rows, 2) * 2 * size
            table = np.bincount(sides, np.tile(times, 2), len(near) * 2 * size).reshape(-1, 2 * size)
            chosen = (table @ weights).argmax(axis=1).astype(np.int32)
            total = np.bincount(rows, times, len(near)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(total), pa.array(chosen)], ["key", "times", "class"])

    rows = docs.select("text").mapInArrow(look_around, "key long, around int, times long")
    # A word has at most one row for each two classes around it, however often it occurs.
    counted = rows.groupBy("key", "around").agg(F.sum("times").alias("times"))
    grouped = counted.groupBy("key").agg(F.collect_list(F.struct("around", "times")).alias("near"))
    return materialize(grouped.mapInArrow(choose, "key long, times long, class int"), "classes")


class Tokens(NamedTuple):
    """Tokens of some texts: the text each belongs to, its index in the model's keys, its class and the one before.

    Both classes are -1 for words that are not looked up. ``others`` lists those words for each text.
    """

    owner: np.ndarray
    found: np.ndarray
    own: np.ndarray
    previous: np.ndarray
    others: pa.Array


_OTHERS = "array<struct<key: long, previous: int, next: int>>"


def read_tokens(texts: pa.Array, model: Model) -> Tokens:
    codes, owner = text_tokens(texts)
    found = find(model.keys, codes)
    own = np.append(model.classes, -1)[found]
    first = np.append(True, owner[1:] != owner[:-1])[: len(owner)]
    previous = np.where(first, len(model.steps) - 1, np.roll(own, 1))
    at = np.flatnonzero(found < 0)
    sides = [previous[at].astype(np.int32), np.append(own, -1)[at + 1].astype(np.int32)]
    words = pa.StructArray.from_arrays([pa.array(codes[at].view(np.int64)), *map(pa.array, sides)], ["key", "previous", "next"])
    ends = np.append(0, np.cumsum(np.bincount(owner[at], minlength=len(texts))))
    return Tokens(owner, found, own, previous, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words))


def place_others(texts: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """The words in ``_others`` of each ``_row``: their ``times``, and the steps ``into`` and ``out`` of their classes.

    A step is the first class times ``size`` plus the second. ``out`` is null before another such word.
    """
    words = texts.select("_row", F.posexplode("_others").alias("at", "word")).select("_row", "at", "word.*")
    placed = words.join(vocabulary, "key", "left").withColumn("class", F.coalesce("class", F.lit(size - 2)))
    before = F.lag("class").over(Window.partitionBy("_row").orderBy("at"))
    return placed.select(
        "_row",
        "times",
        (F.when(F.col("previous") < 0, before).otherwise(F.col("previous")) * size + F.col("class")).alias("into"),
        F.when(F.col("next") >= 0, F.col("class") * size + F.col("next")).alias("out"),
    )


def count_steps(docs: DataFrame, model: Model, vocabulary: DataFrame) -> np.ndarray:
    """How often each class follows each class in ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    size = len(model.steps)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.zeros(size * size, np.int64)
        names = ["_row", "_others", "steps"]
        for piece in pieces(batches, "text"):
            tokens = read_tokens(piece.column("text"), shared.value)
            known = (tokens.own >= 0) & (tokens.previous >= 0)
            steps += np.bincount(tokens.previous[known] * size + tokens.own[known], minlength=size * size)
            none = pa.nulls(piece.num_rows, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([piece.column("_row"), tokens.others, none], names)
        none = [pa.nulls(1, pa.int64()), pa.nulls(1, tokens_type)]
        yield pa.RecordBatch.from_arrays([*none, pa.array([steps])], names)

    tokens_type = read_tokens(pa.array([], pa.string()), model).others.type
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), "text")
    rows = materialize(rows.mapInArrow(count, f"_row long, _others {_OTHERS}, steps array<long>"), "steps")
    others = place_others(rows, vocabulary, size).select(F.explode(F.array("into", "out")).alias("step"))
    counted = rows.select(F.posexplode("steps").alias("step", "times")).union(
        others.where("step is not null").groupBy("step").agg(F.count(F.lit(1)).alias("times"))
    )
    table = counted.groupBy("step").agg(F.sum("times").alias("times")).toPandas()
    steps = np.zeros(size * size)
    steps[table["step"].to_numpy(np.int64)] = table["times"].to_numpy(float)
    return steps.reshape(size, size)


def train(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model of all texts of ``docs``, and the counts and classes of the words that were not in the exchange."""
    vocabulary = count_tokens(docs)
    size = vocabulary.agg(F.count(F.lit(1)), F.coalesce(F.sum("times"), F.lit(0))).first()
    by_times = [F.desc("times"), F.asc("key")]
    top = vocabulary.orderBy(F.desc(F.col("key") == int(_END)), *by_times).limit(CLASSED_WORDS).toPandas()
    words = top["key"].to_numpy(np.int64).view(np.uint64)
    free = max(1, min(CLASSES, len(words)))
    steps = np.zeros((free + 2, free + 2))
    if not len(words):
        return Model(words, np.zeros(0, np.int64), np.zeros(0, np.int64), steps, 0, 0), vocabulary.withColumn("class", F.lit(0))
    classes = np.append(np.arange(len(words)) % free, free)
    classes[0] = free + 1
    pairs = count_pairs(docs, words)
    for _ in range(EXCHANGE_PASSES):
        after, before = neighbour_classes(pairs, classes)
        moved = exchange(classes, after, before, np.array([0, len(words)]))
        if (moved == classes).all():
            break
        classes = moved
    np.add.at(steps, classes, neighbour_classes(pairs, classes)[1])
    others = classify_others(docs, words, classes, steps)
    more = others.orderBy(*by_times).limit(max(0, LOOKED_UP_WORDS - len(words))).toPandas()
    keys = np.append(words, more["key"].to_numpy(np.int64).view(np.uint64))
    order = np.argsort(keys)
    times = np.append(top["times"].to_numpy(np.int64), more["times"].to_numpy(np.int64))[order]
    classes = np.append(classes[:-1], more["class"].to_numpy(np.int64))[order]
    model = Model(keys[order], times, classes, steps, size[1], size[0])
    return model._replace(steps=count_steps(docs, model, others)), others


def log_steps(model: Model) -> np.ndarray:
    """Log10 probability of each class after each class. Words that the corpus lacks are as likely after any."""
    unseen = UNSEEN / (model.total + UNSEEN * (model.distinct + 1))
    steps = chances(model.steps)
    steps[:, -2] = 0
    steps *= (1 - unseen) / steps.sum(axis=1, keepdims=True)
    steps[:, -2] = unseen
    return np.log10(np.maximum(steps, np.finfo(float).tiny))


def score_texts(docs: DataFrame, model: Model, vocabulary: DataFrame) -> DataFrame:
    """Add the texts' log10 probabilities to ``docs``: ``score`` by the model, ``base_score`` by word counts alone.

    Also added: ``n_tokens``, the words and the end; ``n_known``, those that the corpus has; ``train_tokens``, its size.
    """
    steps = log_steps(model) - np.log10(np.maximum(model.steps.sum(axis=0), 1))
    shared = docs.sparkSession.sparkContext.broadcast((model, steps))
    docs = docs.withColumn("_row", F.monotonically_increasing_id())
    columns = [name for name in docs.columns if name != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, steps = shared.value
        counted = np.append(np.log10(model.times + UNSEEN), 0)
        in_class = np.append(np.log10(model.times), 0)
        for piece in pieces(batches, "text"):
            owner, found, own, previous, others = read_tokens(piece.column("text"), model)
            known = (own >= 0) & (previous >= 0)

            def total(values: np.ndarray, owner=owner, rows=piece.num_rows) -> pa.Array:
                return pa.array(np.bincount(owner, values, rows))

            yield pa.RecordBatch.from_arrays(
                [
                    *map(piece.column, columns),
                    pa.array(np.bincount(owner, minlength=piece.num_rows)),
                    pa.array(np.bincount(owner[found >= 0], minlength=piece.num_rows)),
                    total(counted[found]),
                    total(np.where(known, steps[previous, own], 0) + in_class[found]),
                    others,
                ],
                [*columns, "n_tokens", "_known", "_counted", "_score", "_others"],
            )

    schema = docs.select(columns).selectExpr(
        "*", "0L as n_tokens", "0L as _known", "0d as _counted", "0d as _score", f"cast(null as {_OTHERS}) as _others"
    )
    scored = materialize(docs.mapInArrow(score, schema.limit(0).schema), "scored")
    table = F.split(F.lit(" ".join(map(str, steps.ravel().tolist()))), " ").cast("array<double>")
    others = (
        place_others(scored, vocabulary, len(steps))
        .groupBy("_row")
        .agg(
            F.sum(F.log10(F.coalesce("times", F.lit(0)) + UNSEEN)).alias("_more"),
            F.sum(
                F.get(table, F.col("into")) + F.coalesce(F.get(table, F.col("out")), F.lit(0.0)) + F.log10(F.coalesce("times", F.lit(1)))
            ).alias("_steps"),
            F.count("times").alias("_found"),
        )
    )
    base_size = float(np.log10(model.total + UNSEEN * (model.distinct + 1)))
    return (
        scored.join(others, "_row", "left")
        .withColumn("n_known", F.col("_known") + F.coalesce("_found", F.lit(0)))
        .withColumn("train_tokens", F.lit(model.total).cast("long"))
        .withColumn("base_score", F.col("_counted") + F.coalesce("_more", F.lit(0.0)) - F.col("n_tokens") * base_size)
        .withColumn("score", F.col("_score") + F.coalesce("_steps", F.lit(0.0)))
        .drop("_row", "_known", "_counted", "_score", "_others", "_more", "_steps", "_found")
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether the model doesn't learn from a document."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them, and under their word counts alone."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", held_out().alias("held_out"))
    model, vocabulary = train(docs.where("not held_out"))
    return score_texts(docs, model, vocabulary).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
