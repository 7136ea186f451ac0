"""Codes of words and runs against each other, and the memory that they take. All texts are made up."""

import tracemalloc

import numpy as np
import pyarrow as pa

from feedlang.llm import words


def test_equal_runs_have_equal_codes_wherever_they_stand():
    passage = "one two three four"
    texts = pa.array(["x " * 40_000 + passage, None, "", passage + " five", "y" * 70_000 + " " + passage])
    found = words.split_words(texts)
    codes = words.word_codes(found)
    spelled = [found.data[start:end].tobytes() for start, end in zip(found.start, found.end)]
    assert len(set(codes.tolist())) == len(set(spelled))
    starts = words.window_starts(found.first, 4)
    runs = words.run_codes(codes, starts, 4)
    same = [b" ".join(spelled[start : start + 4]) == passage.encode() for start in starts]
    assert sum(same) == 3 and len(set(runs[same].tolist())) == 1 and runs[same][0] not in runs[~np.array(same)]


def test_long_text_takes_little_memory():
    text = pa.array(["lorem ipsum dolor sit amet " * (32_000_000 // 27)])
    tracemalloc.start()
    words.word_codes(words.split_words(text, lower=True))
    kept, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 300e6 and kept < 3e6
