"""Packed texts are read back as they were."""

from __future__ import annotations

import pyarrow as pa

from feedlang.llm.packing import pack, text_lengths, unpack
from feedlang.llm.words import pieces


def test_texts_survive_packing():
    texts = pa.array(["", None, "niño \U0001f600", "word " * 100_000, "\x00\n"])
    assert unpack(pack(texts)).equals(texts) and unpack(pack(texts.slice(2))).equals(texts.slice(2))
    assert text_lengths(pack(texts)).tolist() == [0, 0, 10, 500_000, 2]


def test_pieces_count_unpacked_bytes():
    batch = pa.RecordBatch.from_arrays([pack(pa.array(["x" * 60] * 10))], ["text"])
    assert [piece.num_rows for piece in pieces(iter([batch]), "text", 180, text_lengths)] == [3, 3, 3, 1]
