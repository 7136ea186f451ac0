"""The index of texts against plain Python, over several batches. All texts are made up."""

import hashlib
import re
from collections import defaultdict

from feedlang.llm import text_index

TEXTS = ["a b", "a  b", "a\n\tb", "a b", " a b", None, "", "a b", "A b", " ", "\x0b", "x" * 100_000, "x" * 100_000, "é", "a\x1cb"]


def normal(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_documents_of_a_table(spark, scratch):
    rows = [(number * 37 % 101, text, "own", "own") for number, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, keep_id string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    groups = defaultdict(list)
    for number, text, *_ in rows:
        groups[normal(text)].append(number)
    expected = {
        (number, min(ids), len(ids), number == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for number in ids
    }
    found = text_index.unique_documents(spark, scratch).collect()
    assert len(found) == len(rows) and {tuple(row) for row in found} == expected


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert text_index.unique_documents(spark, scratch).count() == 0


def digests(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.select("doc_id", text_index.text_digest(docs.text).alias("digest"))


def test_index_outlives_its_table_name(spark, scratch):
    """New documents keep the id that their text came with, also after a batch that is given twice."""
    index = text_index.open_index(spark, scratch, 4)
    first = digests(spark, [(5, "a"), (7, "a"), (6, "b"), (None, "c")])
    for _ in range(2):
        text_index.add_texts(first, index, 4)
    spark.sql(f"drop table {index}")
    index = text_index.open_index(spark, scratch, 4)
    later = digests(spark, [(1, "a"), (2, "d"), (3, "d"), (4, "c")])
    text_index.add_texts(later, index, 4)
    assert spark.table(index).count() == 4
    found = {row.doc_id: (row.keep_id, row.group_size) for row in text_index.find_copies(later, index).collect()}
    assert found == {1: (5, 1), 2: (2, 2), 3: (2, 2), 4: (None, 1)}


def test_index_is_not_shuffled(spark, scratch):
    index = text_index.open_index(spark, scratch, 8)
    text_index.add_texts(digests(spark, [(1, "a")]), index, 8)
    new = digests(spark, [(2, "b")]).groupBy("digest").count()
    plan = new.join(spark.table(index).hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1
