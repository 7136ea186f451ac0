"""Which documents are left out before any tokens are paired. All sets and texts are made up."""

import numpy as np

from feedlang.llm import similarity_join


def test_sketches_of_similar_sets_have_enough_in_common():
    draw = np.random.default_rng(5)
    similar = 0
    for _ in range(600):
        one = draw.integers(0, 1 << 63, int(draw.integers(1, 300)), np.uint64)
        kept = one[int(len(one) * draw.random() * 0.2) :]
        other = np.append(kept, draw.integers(0, 1 << 63, int(len(one) * draw.random() * 0.2), np.uint64))
        common = len(np.intersect1d(one, other))
        if 100 * common >= 85 * (len(one) + len(other) - common):
            similar += 1
            sketches = [similarity_join.sketch(codes, 85) for codes in (one, other)]
            shared = len(np.intersect1d(*sketches))
            assert shared >= max(similarity_join.least_common(len(codes), 85) for codes in (one, other))
    assert similar > 100


def test_texts_that_only_share_a_passage_are_not_paired(spark, monkeypatch):
    rows = []
    for number in range(60):
        passage = [f"passage{number // 2}w{n}" for n in range(12)]
        rows.append((number, " ".join([*passage, *(f"own{number}w{n}" for n in range(50))])))
    rows += [(60, rows[7][1] + " more"), (61, rows[8][1])]

    paired, link_groups = set(), similarity_join.link_groups

    def note(tokens, *others):
        paired.update(row["doc_id"] for row in tokens.select("doc_id").distinct().collect())
        return link_groups(tokens, *others)

    monkeypatch.setattr(similarity_join, "link_groups", note)
    # As in a large corpus, far more shingles than counters.
    monkeypatch.setattr(similarity_join, "_COUNTERS", 1 << 6)
    linked = similarity_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row["doc_id"]: row["component_id"] for row in linked.collect()} == {at: at for at in range(60)} | {60: 7, 61: 8}
    assert paired == {7, 60}
