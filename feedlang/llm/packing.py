"""Texts compressed one by one, for shuffles that carry whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard


def pack(texts: pa.Array) -> pa.Array:
    """Each of ``texts`` compressed; null stays null."""
    packer = zstandard.ZstdCompressor(level=3)
    texts = texts.cast(pa.large_binary())
    return pa.array([packer.compress(text.as_buffer()) if text.is_valid else None for text in texts], pa.binary())


def unpack(packed: pa.Array) -> pa.Array:
    """The texts that ``pack`` has compressed."""
    unpacker = zstandard.ZstdDecompressor()
    texts = [unpacker.decompress(text.as_buffer()) if text.is_valid else None for text in packed]
    return pa.array(texts, pa.binary()).cast(pa.string())


def text_lengths(packed: pa.Array) -> np.ndarray:
    """How many bytes each text has once it is unpacked; null has none."""
    return np.array([zstandard.frame_content_size(text.as_buffer()) if text.is_valid else 0 for text in packed], np.int64)
