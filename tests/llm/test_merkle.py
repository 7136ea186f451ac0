"""Merkle proofs against trees built in plain Python. All rows are made up."""

import hashlib
from collections import defaultdict

import pytest

from feedlang.llm import merkle


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The digest that ``leaves`` are joined to, and for each leaf those beside its path."""
    level, proofs, places = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for leaf, place in enumerate(places):
            proofs[leaf] += level[place ^ 1 : (place ^ 1) + 1]
        level = [digest(*level[at : at + 2]) for at in range(0, len(level), 2)]
        places = [place // 2 for place in places]
    return level[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for number, lang, leaf in rows:
        groups[lang].append((number is not None, number or 0, leaf, number))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {name: tree([leaf for _, _, leaf, _ in sorted(groups[name])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return sorted(
        (str(number), str(name), leaf, trees[name][0], root, digest(*own, *upper))
        for name, upper in zip(names, above)
        for (_, _, leaf, number), own in zip(sorted(groups[name]), trees[name][1])
    )


@pytest.mark.parametrize("digits", [2, 8])
def test_proofs_lead_to_the_root(spark, monkeypatch, digits):
    monkeypatch.setattr(merkle, "BLOCK_DIGITS", digits)
    sizes = {"en": 21, None: 3, "": 1, "zh": 8, "é": 2, "=": 5}
    rows = [(number * 7 % 23, lang, digest(f"{lang}{number}")) for lang, size in sizes.items() for number in range(size)]
    rows += [(None, "en", digest("null")), (None, "en", digest("other")), *[(4, "en", digest("same"))] * 3]
    leaves = spark.createDataFrame(rows, "number long, lang string, leaf string")
    proven = merkle.prove(leaves, "lang", "number")
    proven = proven.select("*", merkle.fold(proven.leaf, proven.proof).alias("folded"), merkle.proof_digest(proven.proof).alias("sum"))
    found = proven.collect()
    assert all(row.folded == row.root for row in found)
    assert sorted((str(r.number), str(r.lang), r.leaf, r.subroot, r.root, r.sum) for r in found) == expected(rows)


def test_small_tables(spark):
    one = spark.createDataFrame([(1, None, "a")], "number long, lang string, leaf string")
    row = merkle.prove(one, "lang", "number").first()
    assert (row.subroot, row.root, row.proof) == ("a", "a", [])
    assert merkle.prove(one.limit(0), "lang", "number").count() == 0


def test_fields_of_a_leaf(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string")
    assert row.select(merkle.leaf_digest(row.a, row.b, row.c)).first()[0] == digest("2:12", "-", "2:é")
