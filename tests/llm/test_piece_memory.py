"""Memory that encoding a large batch of texts takes."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from feedlang.llm import merge_dropout


def test_large_batches_are_encoded_piece_by_piece():
    text = "the tree grows and the river runs to the sea " * 100
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1600), "text": [text] * 1600})
    encoder = merge_dropout.MergeDropout(merge_dropout.read_model(), dropout=0)
    tracemalloc.start()
    rows = sum(made.num_rows for made in merge_dropout.encode_batches(encoder, iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 1600
    assert peak < 100 << 20
