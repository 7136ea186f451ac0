"""The corpus pipeline on a small corpus. All texts are made up for the test."""

import random

import corpus_pipeline


def test_stages_take_out_what_they_should_and_leave_the_rest(spark, scratch):
    draw = random.Random(2)
    vocabulary = ["".join(draw.choices("aeiourstlnmd", k=draw.randint(2, 8))) for _ in range(400)]
    texts = dict(enumerate(" ".join(draw.choices(vocabulary, k=60)) for _ in range(200)))
    noise = {1000 + n: " ".join(draw.choices(["###", "|x|", "$$!", "==>", "&&9", "%%{}"], k=60)) for n in range(200)}
    item, fresh = " ".join(draw.choices(vocabulary, k=15)), " ".join(draw.choices(vocabulary, k=60))
    planted = {
        300: texts[0].rsplit(" ", 1)[0] + " changed",
        301: " ".join(texts[1].split(" ")[:30]) + " " + fresh,
        302: " ".join(draw.choices(vocabulary, k=40)) + " " + item,
    }
    rows = [(number, text, len(text)) for number, text in (texts | noise | planted).items()]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    marks = [(number, int(number in texts)) for number in texts | noise]
    spark.createDataFrame(marks, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = {row["doc_id"]: row for row in corpus_pipeline.run(spark, scratch).collect()}
    assert kept.keys() == texts.keys() | {301}
    assert {number: kept[number]["text"] for number in texts} == texts
    assert kept[301]["text"] == fresh and kept[301]["n_chars"] == len(fresh)
    assert all(row["lossless"] and row["piece_ids"] for row in kept.values())
