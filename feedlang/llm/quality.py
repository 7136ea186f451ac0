"""Text quality scored by a small convolutional network over bytes, trained and applied in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters slide over each chunk; the
strongest response of each filter describes the chunk. A hidden layer reads these responses, so it can also
notice what a chunk lacks, as texts that repeat themselves do. The hidden units' maximum and mean over all
chunks give the text's probability of being good.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.llm.columns import keeping_own
from feedlang.llm.words import pieces, ranges, text_bytes

CHUNK, CHUNK_STEP = 256, 248
WIDTH, STRIDE = 8, 2
FILTERS, HIDDEN = 32, 12
TRAINING_TEXTS = 6000
"""The network learns from at most so many labelled texts, chosen by a hash of their ids."""
TRAINING_TEXT_BYTES = 65536
"""Longer texts are scored but not learned from."""
TRAINING_CHUNKS = 24
"""Chunks of a text that one pass of the training looks at; longer texts show others in each pass."""

_PLACES = (CHUNK - WIDTH) // STRIDE + 1
_BLOCK_CHUNKS = 32


def chunk_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of the texts' bytes, padded with zeros, and the number of chunks of each text, at least one."""
    counts = 1 + np.maximum(0, -(-(np.diff(offsets) - CHUNK) // CHUNK_STEP))
    text = np.repeat(np.arange(len(counts)), counts)
    start = offsets[:-1][text] + CHUNK_STEP * ranges(np.zeros(len(counts), np.int64), counts)
    place = start[:, None] + np.arange(CHUNK)
    inside = place < offsets[1:][text][:, None]
    padded = np.append(data, np.uint8(0))
    return np.where(inside, padded[np.minimum(place, len(data))], 0).astype(np.uint8), counts


class ByteNetwork:
    """The network's weights, with the passes forward and back."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.weights = {
            "filters": draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            "mix": draw.normal(0, 0.2, (FILTERS, HIDDEN)).astype(np.float32),
            "shift": np.full(HIDDEN, 0.1, np.float32),
            "out": draw.normal(0, 0.3, 2 * HIDDEN).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def slide(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Each filter's response at each place of the chunks, in blocks of chunks that fit a processor's cache."""
        filters = self.weights["filters"]
        for at in range(0, len(chunks), _BLOCK_CHUNKS):
            block = chunks[at : at + _BLOCK_CHUNKS]
            total = np.zeros((len(block), _PLACES, FILTERS), np.float32)
            for offset in range(WIDTH):
                total += filters[offset].take(block[:, offset : offset + STRIDE * _PLACES : STRIDE], axis=0)
            yield total

    def pool(self, strongest: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hidden units of each chunk, and each text's logit and inputs to it."""
        hidden = np.maximum(0, np.maximum(0, strongest) @ self.weights["mix"] + self.weights["shift"])
        start = np.cumsum(counts) - counts
        pooled = np.concatenate(
            [np.maximum.reduceat(hidden, start), np.add.reduceat(hidden, start) / counts[:, None]], axis=1
        )
        return hidden, pooled @ self.weights["out"] + self.weights["bias"], pooled

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability for each text that it is good."""
        if len(offsets) < 2:
            return np.zeros(0)
        chunks, counts = chunk_texts(data, offsets)
        strongest = np.concatenate([total.max(axis=1) for total in self.slide(chunks)])
        return 1 / (1 + np.exp(-self.pool(strongest, counts)[1].astype(float)))

    def gradients(self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean logistic loss for each of the weights."""
        found = [(total.max(axis=1), total.argmax(axis=1)) for total in self.slide(chunks)]
        strongest, place = (np.concatenate(part) for part in zip(*found, strict=True))
        hidden, logit, pooled = self.pool(strongest, counts)
        slope = ((1 / (1 + np.exp(-logit)) - labels) / len(labels)).astype(np.float32)
        back = slope[:, None] * self.weights["out"]
        text = np.repeat(np.arange(len(counts)), counts)
        top = hidden == pooled[text, :HIDDEN]
        to_hidden = (back[text, :HIDDEN] * top + back[text, HIDDEN:] / counts[text][:, None]) * (hidden > 0)
        to_filters = (to_hidden @ self.weights["mix"].T) * (strongest > 0)
        filters = np.zeros_like(self.weights["filters"])
        number = np.arange(FILTERS)
        for offset in range(WIDTH):
            value = np.take_along_axis(chunks, place * STRIDE + offset, axis=1).astype(np.int64)
            sums = np.bincount((value * FILTERS + number).ravel(), to_filters.ravel(), 256 * FILTERS)
            filters[offset] = sums.reshape(256, FILTERS)
        return {
            "filters": filters,
            "mix": np.maximum(0, strongest).T @ to_hidden,
            "shift": to_hidden.sum(axis=0),
            "out": slope @ pooled,
            "bias": slope.sum(keepdims=True),
        }


def train(texts: Sequence[str], labels: Sequence[int], passes: int = 12, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit a network by Adam steps on batches of texts."""
    network, draw = ByteNetwork(seed), np.random.default_rng(seed)
    if not len(texts):
        network.weights["out"][:] = 0
    chunked = [chunk_texts(*text_bytes(pa.array([text], pa.string())))[0] for text in texts]
    goals = np.asarray(labels, np.float32)
    mean = {name: np.zeros_like(value) for name, value in network.weights.items()}
    square = {name: np.zeros_like(value) for name, value in network.weights.items()}
    step, total = 0, passes * -(-len(texts) // 32)
    for _ in range(passes):
        order = draw.permutation(len(texts))
        for at in range(0, len(order), 32):
            rows = order[at : at + 32]
            parts = [chunked[row] for row in rows]
            parts = [
                part if len(part) <= TRAINING_CHUNKS else part[np.sort(draw.choice(len(part), TRAINING_CHUNKS, False))]
                for part in parts
            ]
            slopes = network.gradients(np.concatenate(parts), np.array([len(part) for part in parts]), goals[rows])
            step += 1
            pace = rate * (1 - step / (total + 1))
            for name, slope in slopes.items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope * slope - square[name])
                change = (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                network.weights[name] -= (pace * change).astype(np.float32)
    return network


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of the training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Learn ``quality`` (1 good, 0 bad) from labelled texts that are not held out.

    Without any usable label, every text scores the same.
    """
    chosen = (
        labels.where(~held_out() & F.col("quality").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_TEXTS)
    )
    texts = docs.where(F.octet_length("text") <= TRAINING_TEXT_BYTES).select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    return train(rows["text"].tolist(), rows["quality"].tolist())


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability that the text is good, and ``predicted``, 1 from 0.5 on, else 0.

    A null text scores as an empty one.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(network)
    columns = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            scores = shared.value.score(*text_bytes(piece.column("text")))
            added = [pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*map(piece.column, columns), *added], [*columns, "score", "predicted"])

    schema = docs.selectExpr("*", "cast(null as double) as score", "cast(null as int) as predicted").limit(0).schema
    return docs.mapInArrow(score, schema)


def drop_bad_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the network takes for bad."""
    network = train_on_labels(docs, labels)
    return keeping_own(docs, ["score", "predicted"], lambda own: score_quality(own, network).where("predicted = 1"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, by a network trained on the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    network = train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
