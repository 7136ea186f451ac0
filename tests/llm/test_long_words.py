"""Words without spaces of any length. All texts are made up."""

import random
import time

import pytest

from feedlang.llm import merge_dropout


@pytest.fixture(scope="module")
def model():
    return merge_dropout.read_model()


def letters(count: int) -> str:
    return "".join(random.Random(count).choices("etaoin shrdlu".replace(" ", "") + "天気é", k=count))


def test_long_words_have_the_ids_of_short_ones(model, monkeypatch):
    """Both ways of working off the agenda leave the same pieces when no merge is skipped."""
    texts = [letters(count) for count in (1, 2, 30, 500, 700)] + ["the weather" * 40, "a" * 600]
    encoder = merge_dropout.MergeDropout(model, 0)
    side_by_side = encoder.encode(texts[:4])[0].tolist()
    monkeypatch.setattr(merge_dropout, "_LONG_WORD", 0)
    assert encoder.encode(texts[:4])[0].tolist() == side_by_side
    alone = encoder.encode(texts)[0].tolist()
    monkeypatch.setattr(merge_dropout, "_LONG_WORD", 1 << 20)
    assert encoder.encode(texts)[0].tolist() == alone


def test_a_very_long_word_is_encoded_in_seconds(model):
    text = letters(200_000)
    encoder, begin = merge_dropout.MergeDropout(model), time.monotonic()
    ids, _ = encoder.encode([text, "short", text])
    assert time.monotonic() - begin < 60
    whole = merge_dropout.MergeDropout(model, 0).encode([text])[0]
    assert len(ids) > 2 * len(whole)
    ends = encoder.encode([text])[1]
    assert encoder.decode(ids[: ends[1]]) == text
