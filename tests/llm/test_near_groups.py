"""Near copies among many texts that are all nearly similar."""

from __future__ import annotations

import random

from feedlang.llm import fingerprints, similarity_join


def test_nearly_similar_texts_are_not_all_paired(spark, monkeypatch):
    draw = random.Random(3)
    base = [f"w{n}" for n in range(120)]
    texts = []
    for number in range(200):
        text = list(base)
        for place in draw.sample(range(120), 4):
            text[place] = f"own{number}at{place}"
        texts.append(text)
    texts += [[*text[:-1], "end"] for text in texts[100:110]]
    sets = [{tuple(text[at : at + 5]) for at in range(116)} for text in texts]
    expected = list(range(len(texts)))
    for one, own in enumerate(sets):
        for other in range(one):
            if 100 * len(own & sets[other]) >= 80 * len(own | sets[other]):
                low, high = sorted((expected[one], expected[other]))
                expected = [low if root == high else root for root in expected]
    assert len(set(expected)) > 150

    compared, verify = [], similarity_join.verify

    def count(pairs, *others):
        compared.append(pairs.count())
        return verify(pairs, *others)

    monkeypatch.setattr(similarity_join, "verify", count)
    docs = spark.createDataFrame([(at, " ".join(text)) for at, text in enumerate(texts)], "doc_id long, text string")
    groups = {row["doc_id"]: row["copy_group"] for row in fingerprints.near_copies(docs).collect()}
    assert [groups[at] for at in range(len(texts))] == expected
    assert sum(compared) < 5 * len(texts)
