"""Seeded fuzzing of the record rule: random made-up lines against Python's strict JSON parser."""

from __future__ import annotations

import json
import random

from feedlang.operators import records
from tests.brute_force import json_object, string_field

KEYS = ["text", "lang", "Text", "full_text", "user", "quoted_status", "id", "timestamp_ms"]
JUNK = [" junk", "}", "]", "] x}", ",{}", ",0]", "\x00garbage", " {\"text\":\"y\"}", "\n", "\r\n", " "]


def _value(rng: random.Random, depth: int = 0):
    kind = rng.randrange(9 if depth < 2 else 6)
    if kind == 0:
        return None
    if kind == 1:
        return rng.choice([True, False])
    if kind == 2:
        return rng.randrange(-10**12, 10**12)
    if kind == 3:
        return rng.choice([0.5, -2.25, 1e-7, 123456.0])
    if kind in (4, 5):
        alphabet = "abcXYZ ñéü\t\n\"\\/<>😀日本"
        return "".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 12)))
    if kind == 6:
        return [_value(rng, depth + 1) for _ in range(rng.randrange(0, 3))]
    return {rng.choice(KEYS): _value(rng, depth + 1) for _ in range(rng.randrange(0, 3))}


def _line(rng: random.Random) -> str | None:
    if rng.random() < 0.03:
        return None
    members = [(rng.choice(KEYS), _value(rng)) for _ in range(rng.randrange(0, 5))]
    ascii_only = rng.random() < 0.5
    body = ",".join(json.dumps(k) + ":" + json.dumps(v, ensure_ascii=ascii_only) for k, v in members)
    line = "{" + body + "}"
    roll = rng.random()
    if roll < 0.15:
        line += rng.choice(JUNK)
    elif roll < 0.2:
        line = "\ufeff" + line
    elif roll < 0.25:
        line = line.replace('"', "'")
    elif roll < 0.3:
        line = line[: rng.randrange(0, len(line) + 1)]
    elif roll < 0.35:
        line = rng.choice([" ", "\t", "\r\n"]) + line + rng.choice(["", " ", "\n", "\r"])
    elif roll < 0.4:
        line = json.dumps([json.loads(line)]) if rng.random() < 0.5 else json.dumps(_value(rng))
    return line


def test_random_lines_follow_the_record_rule(spark):
    rng = random.Random(20260301)
    # Made-up lines: random objects, many deliberately broken.
    lines = [(i, _line(rng)) for i in range(2000)]
    df = spark.createDataFrame(lines, "id INT, value STRING")
    out = records.extract_fields(df, ["text", "lang", "timestamp_ms"], record_col="is_record").collect()
    mismatches = []
    for r in out:
        obj = json_object(r["value"])
        expected = (obj is not None, string_field(obj, "text"), string_field(obj, "lang"), string_field(obj, "timestamp_ms"))
        got = (r["is_record"], r["text"], r["lang"], r["timestamp_ms"])
        if expected != got:
            mismatches.append((r["value"], expected, got))
    assert not mismatches, mismatches[:3]
    assert 0 < sum(1 for r in out if r["is_record"]) < len(out)
