"""Tokens, hashed counts, IDF, TF-IDF and token statistics against brute-force Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from feedlang.operators import features
from feedlang.operators.training import keyed_split
from feedlang.plans import parsing, text_features
from tests.brute_force import ascii_tokens, bucket


def _tokens(spark, texts, pattern=features.ASCII_WORD_SEPARATOR):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id INT, text STRING")
    return [r["tokens"] for r in features.tokenize(df, pattern=pattern).orderBy("line_id").collect()]


def test_ascii_tokenizer_golden(spark):
    # Made-up post texts.
    texts = ["La política, mañana!", "@Bob_1 #Spark https://t.example/Ab", "don't", "", "¡¿!", "😀 日本語"]
    assert _tokens(spark, texts) == [
        ["la", "pol", "tica", "ma", "ana"],
        ["bob_1", "spark", "https", "t", "example", "ab"],
        ["don", "t"],
        [],
        [],
        [],
    ]


def test_unicode_tokenizer_golden(spark):
    # Made-up post texts.
    texts = ["La política, mañana!", "ÉCOLE d'été", "a\u200bb", "नमस्ते दुनिया", "x\u200dy 😀z"]
    assert _tokens(spark, texts, features.UNICODE_WORD_SEPARATOR) == [
        ["la", "política", "mañana"],
        ["école", "d", "été"],
        ["a", "b"],
        ["नमस्ते", "दुनिया"],
        ["x\u200dy", "z"],
    ]


def test_bucket_golden_values(spark):
    df = spark.createDataFrame([(0, "a a b"), (1, "a c"), (2, "a")], "line_id INT, text STRING")
    counts = features.term_counts(features.tokenize(df)).collect()
    got = {(r["line_id"], r["bucket"]): r["tf"] for r in counts}
    assert got == {(0, 7): 2.0, (0, 5): 1.0, (1, 7): 1.0, (1, 8): 1.0, (2, 7): 1.0}
    vectors = features.hasher().transform(features.tokenize(df))
    model = features.fit_idf(vectors)
    w = model.idf.toArray()
    assert w[5] == pytest.approx(math.log(4 / 2)) and w[7] == 0.0 and w[8] == pytest.approx(math.log(4 / 2))
    tfidf = {(r["line_id"], r["bucket"]): r["tfidf"] for r in features.tfidf_entries(vectors, model).collect()}
    assert tfidf[(0, 7)] == 0.0 and tfidf[(0, 5)] == pytest.approx(0.693147, abs=1e-6)


@pytest.fixture(scope="module")
def examples(spark, data_dir):
    return parsing.build_labeled_examples(spark, f"{data_dir}/sf0.01").collect()


def test_hash_term_counts_match_python(spark, sf01, examples):
    expected = Counter()
    for r in examples:
        for t in ascii_tokens(r["text"]):
            expected[(r["line_id"], bucket(t))] += 1
    got = Counter()
    for r in text_features.hash_term_counts(spark, sf01).collect():
        got[(r["line_id"], r["bucket"])] += r["tf"]
    assert got == expected


def test_wide_hash_term_counts_match_python(spark, sf01, examples):
    expected = Counter()
    for r in examples:
        for t in ascii_tokens(r["text"]):
            expected[(r["line_id"], bucket(t, 1 << 18))] += 1
    got = Counter()
    for r in text_features.hash_term_counts_wide(spark, sf01).collect():
        got[(r["line_id"], r["bucket"])] += r["tf"]
    assert got == expected


def test_idf_weights_match_python(spark, sf01, examples):
    n = len(examples)
    df_count = Counter()
    for r in examples:
        for b in {bucket(t) for t in ascii_tokens(r["text"])}:
            df_count[b] += 1
    rows = text_features.fit_idf_weights(spark, sf01).collect()
    assert len(rows) == 20
    for r in rows:
        assert r["num_docs"] == n
        assert r["doc_freq"] == df_count[r["bucket"]]
        assert r["idf"] == pytest.approx(math.log((n + 1) / (df_count[r["bucket"]] + 1)))


def test_tfidf_vectors_are_counts_times_weights(spark, sf01):
    weights = {r["bucket"]: r["idf"] for r in text_features.fit_idf_weights(spark, sf01).collect()}
    counts = Counter()
    for r in text_features.hash_term_counts(spark, sf01).collect():
        counts[(r["line_id"], r["bucket"], round(r["tf"] * weights[r["bucket"]], 9))] += 1
    got = Counter((r["line_id"], r["bucket"], round(r["tfidf"], 9)) for r in text_features.tfidf_vectors(spark, sf01).collect())
    assert got == counts


def test_train_weights_only_see_training_rows(spark, sf01):
    out = text_features.tfidf_test_with_train_weights(spark, sf01)
    split = {r["line_id"]: r["split"] for r in keyed_split(text_features.labelled(spark, sf01)).collect()}
    assert {split[r["line_id"]] for r in out.select("line_id").collect()} == {"test"}


def test_token_statistics(spark, sf01):
    parsed = parsing.parse_tweets(spark, sf01).collect()
    per_lang = {}
    for r in parsed:
        per_lang.setdefault(r["lang"], []).append(ascii_tokens(r["tweet"]))
    stats = {r["lang"]: r for r in text_features.tokens_per_language(spark, sf01).collect()}
    for lang, docs in per_lang.items():
        assert stats[lang]["n_rows"] == len(docs)
        assert stats[lang]["n_tokens"] == sum(len(d) for d in docs)
        assert stats[lang]["n_distinct_tokens"] == len({t for d in docs for t in d})
    top = text_features.top_tokens_by_language(spark, sf01).collect()
    for lang, docs in per_lang.items():
        c = Counter(t for d in docs for t in d)
        expected = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        got = sorted((r["rank"], r["token"], r["n"]) for r in top if r["lang"] == lang)
        assert got == [(i + 1, t, n) for i, (t, n) in enumerate(expected)]
    approx = text_features.approx_top_tokens(spark, sf01).collect()
    for lang, docs in per_lang.items():
        c = Counter(t for d in docs for t in d)
        total = sum(c.values())
        listed = {r["token"]: r["est_share"] for r in approx if r["lang"] == lang}
        for t, n in c.items():
            if n / total >= 0.01:
                assert t in listed and abs(listed[t] - n / total) <= 0.1 * n / total
            if n / total < 0.005:
                assert t not in listed


def test_bucket_collisions(spark, sf01, examples):
    occurrences = Counter(t for r in examples for t in ascii_tokens(r["text"]))
    expected = {}
    for t, n in occurrences.items():
        d, o = expected.get(bucket(t), (0, 0))
        expected[bucket(t)] = (d + 1, o + n)
    got = {r["bucket"]: (r["n_distinct_tokens"], r["n_occurrences"]) for r in text_features.hash_bucket_collisions(spark, sf01).collect()}
    assert got == expected


def test_unicode_words_match_python_regex(spark, odd):
    import regex

    separator = regex.compile(r"[^\p{L}\p{M}\p{Nd}\p{Pc}\u200c\u200d]")
    texts = {r["line_id"]: r["text"] for r in parsing.build_labeled_examples(spark, odd).collect()}
    for r in text_features.tokenize_unicode_words(spark, odd).collect():
        assert r["tokens"] == [t for t in separator.split(texts[r["line_id"]].lower()) if t], r["line_id"]


def test_random_tokens_land_in_their_murmur3_buckets(spark):
    import random

    rng = random.Random(42)
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789_"
    # Made-up tokens of every length from 1 to 20, so every tail length of the hash is exercised.
    tokens = ["".join(rng.choice(alphabet) for _ in range(n)) for n in range(1, 21) for _ in range(25)]
    df = spark.createDataFrame([(i, [t]) for i, t in enumerate(tokens)], "line_id INT, tokens ARRAY<STRING>")
    for width in (20, 1 << 18):
        got = {r["line_id"]: r["bucket"] for r in features.term_counts(df, ["line_id"], width).collect()}
        assert got == {i: bucket(t, width) for i, t in enumerate(tokens)}
