"""Reply threads and recovered posts against plain Python (all posts are made up)."""

from __future__ import annotations

import json
import random

import pytest

from feedlang.plans import recovery, threads
from feedlang.schemas import LANDED_LINES


@pytest.fixture()
def write_lines(spark, scratch):
    def write(lines):
        rows = [(number, "file", None, None, value if value is None else json.dumps(value)) for number, value in lines]
        spark.createDataFrame(rows, LANDED_LINES).write.parquet(f"{scratch}/tweet_lines.parquet")
        return scratch

    return write


def walk(answers: dict) -> dict:
    """Root and depth of every post, step by step."""
    found = {}
    for post in answers:
        at, depth = post, 0
        while answers.get(at) is not None and depth <= len(answers):
            at, depth = answers[at], depth + 1
        found[post] = (at, depth) if depth <= len(answers) else (None, None)
    return found


def random_replies(seed: int, count: int = 300) -> dict:
    draw = random.Random(seed)
    return {str(n): draw.choice([None, str(draw.randrange(count + 20)), str(max(0, n - 1)), "7"]) for n in range(count)}


@pytest.mark.parametrize(
    "answers",
    [
        {str(n): str(n - 1) if n else None for n in range(150)},
        {"a": "a", "b": "a", "c": "d", "d": "c", "e": "b", "f": "gone", "g": "f", "h": None},
        random_replies(1),
        random_replies(2),
    ],
    ids=["chain", "circles", "random", "random2"],
)
def test_threads_are_walked_to_their_start(spark, answers):
    posts = spark.createDataFrame(list(answers.items()), "id_str string, answers string")
    got = threads.thread_starts(posts).collect()
    assert len(got) == len(answers)
    assert {r["id_str"]: (r["root_id"], r["depth"]) for r in got} == walk(answers)


def test_lowest_line_tells_what_a_post_answers(spark, write_lines):
    lines = [
        (5, {"id_str": "2", "in_reply_to_status_id_str": "9"}),
        (3, {"id_str": "2", "in_reply_to_status_id_str": "1"}),
        (3, {"id_str": "2", "in_reply_to_status_id_str": "1"}),
        (4, {"id_str": "3", "in_reply_to_status_id_str": 2, "retweeted_status": {"id_str": "8"}}),
        (1, {"id_str": "1"}), (2, {"id_str": 6}), (6, None), (7, {"id_str": "02", "in_reply_to_status_id_str": "2"}),
    ]
    got = {tuple(row) for row in threads.link_reply_threads(spark, write_lines(lines)).collect()}
    assert got == {("1", "1", 0), ("2", "1", 1), ("3", "3", 0), ("02", "1", 2)}


def test_no_posts_no_threads(spark, write_lines):
    folder = write_lines([(1, {"delete": {}})])
    assert threads.link_reply_threads(spark, folder).count() == 0
    assert recovery.recover_embedded_posts(spark, folder).count() == 0


def test_posts_inside_others_are_recovered(spark, write_lines):
    def post(name, text="hola", lang="es", **more):
        return {"id_str": name, "text": text, "lang": lang, **more}

    lines = [
        (9, {"retweeted_status": post("a", "late")}),
        (2, {"retweeted_status": post("a", "first"), "quoted_status": post("a", "second"), "lang": "fr"}),
        (3, {"quoted_status": post("b", "outer"), "retweeted_status": post("c", lang="fr", quoted_status=post("b", "inner"))}),
        (4, {"retweeted_status": post("d", quoted_status=post("e", "deep", "en"))}),
        (5, post("d")), (6, {"delete": {"status": {"id_str": "f"}}}), (7, {"quoted_status": post("f")}),
        (8, {"retweeted_status": post("g"), "quoted_status": "text"}), (10, post("g", lang="fr")),
        (11, {"retweeted_status": [post("h")], "quoted_status": post("i")}), (12, {"quoted_status": post("j", text=None)}),
        (13, {"quoted_status": post("k", lang="ES")}), (14, {"quoted_status": post(5)}), (15, None),
        (16, {"delete": "x", "retweeted_status": post("l", "", quoted_status=3)}),
    ]
    got = {tuple(row) for row in recovery.recover_embedded_posts(spark, write_lines(lines)).collect()}
    assert got == {
        ("a", 2, "first", "es"), ("b", 3, "outer", "es"), ("e", 4, "deep", "en"), ("g", 8, "hola", "es"),
        ("i", 11, "hola", "es"), ("l", 16, "", "es"),
    }
