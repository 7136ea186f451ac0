"""Token ids of documents in compact binary files.

Ids are replaced by their rank in the corpus, the most frequent first, so that most take a single byte. A
block of a file holds whole documents and consists of, in little-endian order:

- three 64-bit numbers: documents, ids and data bytes in the block;
- for each document its 64-bit key (the smallest number stands for null), then its 64-bit number of ids;
- control bytes: four ids each, two bits an id, the first in the lowest bits: bytes of the rank less one;
- data bytes: the ranks themselves, each in as many bytes as its control bits say.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import IO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlang.llm.files import read_files, write_files
from feedlang.llm.words import pieces, ranges, text_bytes
from feedlang.storage import materialize

END_ID = 0
CACHED_SEGMENTS = 1_000_000
"""Segments whose ids a worker remembers; when it has met so many, it starts anew."""

_CACHED_IDS = 1 << 23
_PIECE_BYTES = 4 << 20
_NULL_KEY = np.iinfo(np.int64).min
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
"""Byte lengths of the four ids behind each control byte."""

_WHITE = np.zeros(256, bool)
_WHITE[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
_WIDE_WHITE = [int.from_bytes(char.encode()) for char in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"]
_WIDE_WHITE += [int.from_bytes(chr(code).encode()) for code in range(0x2000, 0x200B)]
"""White space beyond ASCII, as the numbers that its UTF-8 bytes make."""


def _wide_white(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space of two or three bytes begins at the places ``at`` of ``data``."""
    known = (at >= 0) & (at < len(data) - 1)
    first, second, third = (data[np.clip(at + n, 0, len(data) - 1)].astype(np.int32) for n in range(3))
    two = first << 8 | second
    return known & (np.isin(two, _WIDE_WHITE) | np.isin(two << 8 | third, _WIDE_WHITE))


def single_spaces(data: np.ndarray) -> np.ndarray:
    """Places of the spaces in UTF-8 text that stand between two characters other than white space."""
    at = np.flatnonzero(data[1:-1] == 0x20) + 1
    at = at[~(_WHITE[data[at - 1]] | _WHITE[data[at + 1]])]
    beyond = np.flatnonzero((data[at - 1] | data[at + 1]) >= 0x80)
    near = at[beyond]
    white = _wide_white(data, near + 1) | _wide_white(data, near - 2) | _wide_white(data, near - 3)
    return np.delete(at, beyond[white])


class TextEncoder:
    """Encodes texts with a byte-level BPE of the tokenizers library, remembering segments it has met.

    Such a tokenizer always cuts a text before a single space that stands between other characters. So a text is
    cut there, each distinct segment is encoded once, and the texts' ids are put together from those of the segments.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[number for token, number in vocabulary.items() if token.startswith("Ġ")]] = True
        self.dtype = np.dtype("<u2" if len(self.opens) <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        """Remember only the end id, as if it were segment 0."""
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.array([END_ID], self.dtype), np.array([0, 1])

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, self.dtype) for one in encoded]

    def _learn(self, segments: list[str]) -> None:
        """Remember the ids of new ``segments``.

        Of a segment whose only space is its first character, the first token alone holds a space, so many such
        segments are encoded as one text.
        """
        plain = [segment for segment in segments if segment[0] == " " and segment.count(" ") == 1]
        others = [segment for segment in segments if segment[0] != " " or segment.count(" ") > 1]
        ids, lengths = [self.ids], [np.diff(self.ends)]
        for at in range(0, len(plain), 2000):
            found = self._encode(["".join(plain[at : at + 2000])])[0]
            ids.append(found)
            lengths.append(np.diff(np.flatnonzero(self.opens[found]), append=len(found)))
        alone = self._encode(others)
        ids += alone
        lengths.append(np.array([len(own) for own in alone], np.int64))
        self.known.update(zip(plain + others, range(len(self.ends) - 1, len(self.ends) - 1 + len(segments)), strict=True))
        self.ids, self.ends = np.concatenate(ids), np.cumsum(np.concatenate([[0], *lengths]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` (null: empty), each text's followed by the end id, and how many each text has."""
        data, offsets = text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[single_spaces(data)] = cut[offsets] = True
        bounds = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter((self.known.get(segment, 0) for segment in distinct), np.int64, len(distinct))
        new = np.flatnonzero(numbers == 0)
        if len(self.known) + len(new) > CACHED_SEGMENTS or len(self.ids) > _CACHED_IDS:
            self._forget()
            new = np.arange(len(distinct))
        if len(new):
            self._learn([distinct[place] for place in new])
            numbers[new] = [self.known[distinct[place]] for place in new]
        upto = np.searchsorted(bounds, offsets[1:])
        chosen = np.insert(numbers[segments.indices.to_numpy()], upto, 0)
        lengths = np.diff(self.ends)[chosen]
        ends = np.cumsum(lengths)[upto + np.arange(len(upto))]
        return self.ids[ranges(self.ends[chosen], lengths)], np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder that all tasks of a worker share."""
    return TextEncoder(definition)


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """Write ``doc_id`` and ``ids`` of all ``docs``: two bytes for each id, or four if the vocabulary needs them.

    Each document's ids end with the end id; a null text has no others. They are compressed, which also makes the
    shuffle that orders them smaller.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(shared.value), zstandard.ZstdCompressor(level=1)
        for piece in pieces(batches, "text", _PIECE_BYTES):
            ids, counts = encoder.encode(piece.column("text"))
            binary = pa.array([packer.compress(own) for own in np.split(ids, np.cumsum(counts)[:-1])], pa.binary())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), binary], ["doc_id", "ids"])

    return materialize(docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary"), "encoded")


def _unpacked(binary: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents, and how many each has."""
    unpacker = zstandard.ZstdDecompressor()
    documents = [unpacker.decompress(own) for own in binary.to_pylist()]
    return np.frombuffer(b"".join(documents), dtype), np.array([len(own) // dtype.itemsize for own in documents], "<i8")


def frequency_order(encoded: DataFrame, dtype: np.dtype) -> np.ndarray:
    """All ids in ``encoded``, the most frequent first: at most the whole vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for piece in pieces(batches, "ids", _PIECE_BYTES):
            seen = np.bincount(_unpacked(piece.column("ids"), dtype)[0], minlength=len(total))
            seen[: len(total)] += total
            total = seen
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "times"])

    counts = encoded.select("ids").mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times").alias("times"))
    rows = counts.toPandas().sort_values(["times", "id"], ascending=[False, True])
    return rows["id"].to_numpy(np.uint32)


def pack(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of ``ranks``."""
    sizes = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    used = np.arange(4) < sizes[:, None]
    return control, ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ranks behind control and data bytes."""
    sizes = _LENGTHS[control].reshape(-1)[:count]
    ranks = np.zeros((count, 4), np.uint8)
    ranks[np.arange(4) < sizes[:, None]] = data
    return ranks.reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, definition: str) -> tuple[DataFrame, np.ndarray]:
    """Encode ``docs`` and write them in ascending ``doc_id`` order.

    Returns the list of files, and all ids in the order of their ranks.
    """
    encoded, dtype = encode_texts(docs, definition), text_encoder(definition).dtype
    order = frequency_order(encoded, dtype)
    rank = np.zeros(int(order.max(initial=0)) + 1, np.uint32)
    rank[order] = np.arange(len(order))
    shared = docs.sparkSession.sparkContext.broadcast(rank)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int]]:
        for piece in pieces(batches, "ids", _PIECE_BYTES):
            ids, counts = _unpacked(piece.column("ids"), dtype)
            keys = piece.column("doc_id").fill_null(int(_NULL_KEY)).to_numpy().astype("<i8")
            control, data = pack(shared.value[ids])
            head = np.array([piece.num_rows, counts.sum(), len(data)], "<i8")
            yield b"".join(part.tobytes() for part in (head, keys, counts, control, data)), int(counts.sum())

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_files(ordered, "token-ids", ".ids", blocks), order


def read_token_files(files: DataFrame, order: np.ndarray) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    shared = files.sparkSession.sparkContext.broadcast(order)

    def documents(stream: IO[bytes], file: dict) -> Iterator[pa.RecordBatch]:
        start = file["start"]
        while head := stream.read(24):
            docs, total, size = np.frombuffer(head, "<i8").tolist()
            keys, counts = np.frombuffer(stream.read(16 * docs), "<i8").reshape(2, docs)
            control = np.frombuffer(stream.read(-(-total // 4)), np.uint8)
            ids = shared.value[unpack(control, np.frombuffer(stream.read(size), np.uint8), total)].astype("<u4")
            ends = np.cumsum(counts)
            binary = [ids[end - count : end].tobytes() for end, count in zip(ends, counts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, mask=keys == _NULL_KEY), pa.array(start + ends - counts), pa.array(binary, pa.binary())],
                ["doc_id", "start", "ids"],
            )
            start += total

    before = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("units").over(before), F.lit(0)))
    return read_files(placed, documents, "doc_id long, start long, ids binary")


def tokenized_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, write their ids to files, and describe each document as the files hold it.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default the environment variable TOKENIZER_DIR names it.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_token_files(*write_token_files(docs, definition)).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
