"""The text operators against plain Python on small rows, odd ones included. All texts are made up."""

import gzip
import hashlib
import io
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedlang.llm import (
    class_ngrams,
    decontamination,
    fingerprints,
    merge_dropout,
    quality,
    repeated_text,
    sharding,
    similarity_join,
    token_files,
    warc,
)

SCHEMA = "doc_id long, text string, size string, score string"


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    words = [f"w{n}" for n in range(300)] + ["É", "x-y", "日本"]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 3, 12, 13, 60, 200]))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=40))
    texts += [f"{text}\n{passage}  {text[:9]}" for text in texts[:6]]
    for text in texts[:8]:
        parts = text.split(" ")
        parts[len(parts) // 2] = "changed"
        texts += [text, " ".join(parts)]
    return [*texts, None, "", "  \t", "A", "a", passage * 30, " ", "a" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(number, text, "own", "own") for number, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None, lower: bool = False) -> list[str]:
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split(None) if word]


def test_adding_a_shard_moves_rows_only_into_it(docs, empty):
    rows = sharding.number_within(sharding.assign_shards(docs, "doc_id", [1.0, 2.0, 1.0]), "shard", "slot").collect()
    assert len(rows) == docs.count()
    assert all(row["grown_shard"] in (row["shard"], 3) for row in rows)
    for shard in range(3):
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.number_within(sharding.assign_shards(empty, "doc_id", [1.0]), "shard", "slot").count() == 0


def test_windows_of_items_are_found(spark, docs, empty):
    texts = made_up_texts()
    items = [(1, texts[41]), (2, "A"), (3, None), (4, ""), (None, texts[2]), (5, texts[41])]
    items = spark.createDataFrame(items, "item_id long, text string")
    patterns: dict[tuple, set] = {}
    cut = decontamination.split_words
    for item, text in items.collect():
        found = cut(pa.array([text]), decontamination.ALPHANUMERIC, lower=True)
        own = [found.data[a:b].tobytes() for a, b in zip(found.start, found.end)]
        for start in range(max(1, len(own) - 12) if own else 0):
            patterns.setdefault(tuple(own[start : start + 13]), set()).add(item)
    for row in decontamination.find_contamination(docs, items).collect():
        found = cut(pa.array([row["text"]]), decontamination.ALPHANUMERIC, lower=True)
        own = [found.data[a:b].tobytes() for a, b in zip(found.start, found.end)]
        hit, ids = set(), set()
        for start, size in itertools.product(range(len(own)), {len(pattern) for pattern in patterns}):
            if names := patterns.get(tuple(own[start : start + size])) if start + size <= len(own) else None:
                hit |= set(range(start, start + size))
                ids |= {str(name) for name in names if name is not None}
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(own), len(hit), sorted(ids))
    assert decontamination.drop_contaminated(empty, items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).columns == docs.columns


def linked_texts(texts: list[str | None], size: int, percent: int) -> tuple[list[set], list[int]]:
    """Each text's runs of ``size`` words, and the first text that links lead to, by comparing all pairs."""
    sets = []
    for text in texts:
        own = words(text, lower=True)
        sets.append({tuple(own[at : at + size]) for at in range(max(1, len(own) - size + 1))} if own else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return sets, root


def test_similar_documents_are_linked(docs, empty):
    sets, root = linked_texts(made_up_texts(), 4, 85)
    rows = similarity_join.link_documents(docs).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows} == {
        number: (len(own), root[number]) for number, own in enumerate(sets)
    }
    assert similarity_join.link_documents(empty).count() == 0
    kept = similarity_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == set(linked_texts(made_up_texts(), 5, 80)[1])


def test_one_of_near_copies_stays(spark):
    """One changed word leaves 41 of 51 runs of five words in common in a text of 50 words, 39 of 49 in one of 48."""
    rows = []
    for number, length in enumerate((50, 48)):
        text = [f"t{number}w{n}" for n in range(length)]
        rows += [(10 * number, " ".join(text)), (10 * number + 1, " ".join([*text[:25], "changed", *text[26:]]))]
    kept = similarity_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(row.doc_id for row in kept.collect()) == [0, 10, 11]


def test_repeated_passages_are_cut(docs, empty):
    first: dict[tuple, int] = {}
    expected = {}
    for number, text in enumerate(made_up_texts()):
        own, gone = words(text), set()
        for start in range(len(own) - 12):
            if first.setdefault(tuple(own[start : start + 13]), number) < number:
                gone |= set(range(start, start + 13))
        expected[number] = (len(own), " ".join(word for at, word in enumerate(own) if at not in gone) if gone else None)
    rows = repeated_text.remove_repeats(docs).collect()
    assert {row["doc_id"]: (row["n_words"], row["kept"]) for row in rows} == expected
    assert repeated_text.remove_repeats(empty).count() == 0
    assert repeated_text.drop_repeated_passages(docs).columns == docs.columns


def test_fingerprints_tell_how_like_texts_are(spark, docs, empty):
    text = " ".join(f"w{n}" for n in range(900))
    rows = [(1, text, text), (2, text, " ".join(text.split()[:600])), (3, None, ""), (4, text, None)]
    marked = fingerprints.add_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, other string"), ["other"])
    near = {row["doc_id"]: row["near_other"] for row in marked.collect()}
    assert near[1] == near[3] == 1 and near[4] < 0.05 and abs(near[2] - 2 / 3) < 0.15
    groups = {row["doc_id"]: row["copy_group"] for row in fingerprints.near_copies(docs).collect()}
    texts = made_up_texts()
    assert all(groups[number] == groups[texts.index(text)] for number, text in enumerate(texts) if words(text))
    assert fingerprints.near_copies(empty).count() == 0


def test_quality_network_learns(docs, empty):
    draw = random.Random(1)
    good = [" ".join(draw.choices(["the", "tree", "grows", "of", "and", "green."], k=60)) for _ in range(150)]
    bad = [" ".join(draw.choices(["###", "the!!", "|x|", "of**"], k=60)) for _ in range(150)]
    network = quality.train(good[:100] + bad[:100], [1] * 100 + [0] * 100, passes=4)
    scores = network.score(*quality.text_bytes(pa.array(good[100:] + bad[100:])))
    assert (scores[:50] >= 0.5).mean() > 0.95 and (scores[50:] < 0.5).mean() > 0.95
    rows = quality.score_quality(docs, network).collect()
    assert len(rows) == docs.count() and all(0 <= row["score"] <= 1 for row in rows)
    assert set(quality.train([], []).score(*quality.text_bytes(pa.array(["a", None, "b c"])))) == {0.5}
    assert quality.score_quality(empty, network).count() == 0


def test_language_model_probabilities_sum_to_one(docs, empty):
    model, vocabulary = class_ngrams.train(docs)
    steps = 10 ** class_ngrams.log_steps(model)
    assert np.allclose(steps.sum(axis=1), 1)
    rows = class_ngrams.score_texts(docs, model, vocabulary).collect()
    assert {row["doc_id"]: row["n_tokens"] for row in rows} == {n: len(words(t)) + 1 for n, t in enumerate(made_up_texts())}
    assert all(row["n_known"] == row["n_tokens"] and row["base_score"] <= 0 for row in rows)
    model, vocabulary = class_ngrams.train(empty)
    assert all(row["n_known"] == 0 for row in class_ngrams.score_texts(docs, model, vocabulary).collect())


def test_base_scores_are_those_of_counted_tokens(docs):
    tokens = [[*words(text, lower=True), None] for text in made_up_texts()]
    times = Counter(itertools.chain.from_iterable(tokens))
    total = times.total() + 0.1 * (len(times) + 1)
    expected = [sum(math.log10((times[token] + 0.1) / total) for token in own) for own in tokens]
    rows = class_ngrams.score_texts(docs, *class_ngrams.train(docs)).orderBy("doc_id").collect()
    assert [row["base_score"] for row in rows] == pytest.approx(expected, rel=1e-9)


def test_rare_words_are_told_apart_by_their_neighbours(spark, monkeypatch):
    """The exchange has the 53 frequent tokens; 150 other words occur twice, each always after the same one of two words."""
    monkeypatch.setattr(class_ngrams, "CLASSED_WORDS", 53)
    rows = [(n, " ".join(f"{one} {one}{n % 25} {one} {one}rare{n % 75}" for _ in "ab")) for n in range(75) for one in ("le", "the")]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    texts = ["the therare3", "the lerare3", "le lerare3", "le therare3", "lerare1 therare2 new new therare4"]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = []
    for looked_up in (1 << 17, 80, 0):
        monkeypatch.setattr(class_ngrams, "LOOKED_UP_WORDS", looked_up)
        model, vocabulary = class_ngrams.train(corpus)
        assert model.steps.sum() == model.total == 75 * 2 * 9
        assert model.steps[:, -2].sum() == 0
        scored = class_ngrams.score_texts(asked, model, vocabulary).orderBy("doc_id").collect()
        assert [row["n_known"] for row in scored] == [3, 3, 3, 3, 4]
        scores.append([row["score"] for row in scored])
    assert np.allclose(scores, scores[0])
    assert scores[0][0] > scores[0][1] + 1 and scores[0][2] > scores[0][3] + 1


def test_piece_ids_decode_to_the_text(docs, empty):
    from sentencepiece import SentencePieceProcessor

    model = merge_dropout.read_model()
    library = SentencePieceProcessor(model_proto=model)
    texts = [text or "" for text in made_up_texts()]
    ids, ends = merge_dropout.MergeDropout(model, dropout=0).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == library.encode(texts)
    one, two = (merge_dropout.MergeDropout(model, 0.3, seed).encode(texts)[0] for seed in (1, 2))
    assert one.tolist() != two.tolist()
    encoded = merge_dropout.encode_texts(docs, model, 0.3)
    for row in merge_dropout.decode_texts(encoded, model).collect():
        assert row["lossless"] and row["decoded"] == (row["text"] or "")
    assert merge_dropout.encode_texts(empty, model).count() == 0


def test_each_occurrence_of_a_word_skips_its_own_merges(monkeypatch):
    encoder = merge_dropout.MergeDropout(merge_dropout.read_model())
    for word, least in (("and", 2), ("people", 5), ("information", 20)):
        ids, _ = encoder.encode([" ".join([word] * 4000)])
        starts = np.flatnonzero(encoder.data[encoder.starts[ids]] == ord(" "))
        assert len({tuple(own.tolist()) for own in np.split(ids, starts)} - {()}) >= least
    texts = [text or "" for text in made_up_texts()] + ["people and information"] * 2
    ids, ends = encoder.encode(texts)
    for text, start, end in zip(texts, ends[:-1], ends[1:]):
        assert encoder.encode([text])[0].tolist() == ids[start:end].tolist()
    monkeypatch.setattr(encoder, "_changed", lambda word, keys, steps: np.arange(len(word)))
    assert encoder.encode(texts)[0].tolist() == ids.tolist()


def test_token_files_hold_the_ids_in_order(docs, empty):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, start = Tokenizer.from_str(definition), 0
    rows = token_files.read_token_files(*token_files.write_token_files(docs, definition)).collect()
    for row, text in zip(sorted(rows, key=lambda row: row["doc_id"]), made_up_texts(), strict=True):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["start"], ids) == (start, [*library.encode(text or "", add_special_tokens=False).ids, 0])
        start += len(ids)
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, 3], np.uint32)
    assert token_files.unpack(*token_files.pack(ranks), len(ranks)).tolist() == ranks.tolist()
    assert token_files.read_token_files(*token_files.write_token_files(empty, definition)).count() == 0


def test_texts_cut_at_single_spaces_have_the_ids_of_whole_texts(monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    draw, library = random.Random(3), Tokenizer.from_str(definition)
    parts = [*"  \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000ab1.'éß日、’—", "word", "'s", " the", "<|endoftext|>", "👍🏽"]
    texts = ["".join(draw.choices(parts, k=draw.choice([0, 1, 2, 5, 40]))) for _ in range(4000)]
    monkeypatch.setattr(token_files, "CACHED_SEGMENTS", 3000)
    encoder = token_files.TextEncoder(definition)
    for at in range(0, len(texts), 500):
        ids, counts = encoder.encode(pa.array([None, *texts[at : at + 500]]))
        found = [own.tolist() for own in np.split(ids, np.cumsum(counts))[:-1]]
        assert found == [[0], *([*library.encode(text, add_special_tokens=False).ids, 0] for text in texts[at : at + 500])]


def test_archives_hold_each_payload_once(spark):
    long = "é" * 700
    pages = [(1, "http://a/\r\nb", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(warc.link_revisits(pages))).collect()
    found = {row["record_id"]: (row["record_type"], row["refers_to"], row["payload"]) for row in rows}
    assert found["urn:page:1"] == ("revisit", "urn:page:2", None)
    assert [found[f"urn:page:{n}"][0::2] for n in (2, 3, 4, 5)] == [("response", x) for x in (long, "short", "short", "")]
    assert {row["payload_digest"] for row in rows if row["payload_bytes"] == 1400} == {hashlib.sha1(long.encode()).hexdigest()}
    assert warc.read_archives(warc.write_archives(warc.link_revisits(pages.limit(0)))).count() == 0


def test_damaged_archives_are_refused():
    record = warc.format_record("urn:page:1", "u", b"payload", None, "2026-01-01T00:00:00Z")
    assert [one.payload for one in warc.read_records(io.BytesIO(record * 2))] == [b"payload"] * 2
    for damaged in (record[:-20], gzip.compress(gzip.decompress(record).replace(b"payload\r\n\r\n", b"pAyload\r\n\r\n"))):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(damaged)))
