"""Brute-force Python versions of the record rules, for comparing small tables row by row."""

from __future__ import annotations

import json
import re


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def json_object(value):
    """The parsed object when ``value`` is exactly one JSON object (JSON white space allowed), else None."""
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def string_field(obj, key):
    if obj is None:
        return None
    v = obj.get(key)
    return v if isinstance(v, str) else None


def ascii_tokens(text: str) -> list[str]:
    return [t for t in re.split(r"[^A-Za-z0-9_]", text.lower()) if t]


def label_of(lang):
    return 0 if lang == "en" else 1 if lang == "es" else -1


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    n = len(data)
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[n - n % 4 :]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(token: str, n: int = 20) -> int:
    return murmur3_32(token.encode("utf-8")) % n
