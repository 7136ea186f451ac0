"""Category indexer: numbering laws, nulls, unseen values, schema checks, persistence, skewed keys."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlang.operators.indexer import CategoryIndexer, CategoryIndexModel
from feedlang.plans import indexing, parsing
from feedlang.sources.tables import landed_lines


def _numbering_ok(pairs):
    """Equal labels share a number, different labels differ, numbers are exactly 0..n-1."""
    by_label = {}
    for label, index in pairs:
        by_label.setdefault(label, set()).add(index)
    assert all(len(v) == 1 for v in by_label.values())
    numbers = sorted(v.pop() for v in by_label.values())
    assert numbers == [float(i) for i in range(len(numbers))]


def test_null_is_a_category_and_numbers_are_dense(spark):
    fit_on = spark.createDataFrame([("es",), ("en",), (None,), ("es",)], "category STRING")
    model = CategoryIndexer(inputCol="category", outputCol="idx").fit(fit_on)
    table = model.labels_table().collect()
    assert sorted((r["label"] or "", r["n_rows"]) for r in table) == [("", 1), ("en", 1), ("es", 2)]
    _numbering_ok([(r["label"], r["label_index"]) for r in table])
    apply_to = spark.createDataFrame([("en",), ("es",), (None,)], "category STRING")
    out = model.transform(apply_to).collect()
    mapping = {r["label"]: r["label_index"] for r in table}
    assert sorted((r["category"] or "", r["idx"]) for r in out) == sorted(
        (c or "", mapping[c]) for c in ("en", "es", None)
    )


def test_unseen_value_fails_when_collected(spark):
    model = CategoryIndexer(inputCol="c", outputCol="i").fit(spark.createDataFrame([("en",), ("es",)], "c STRING"))
    for unseen in ("fr", None):
        with pytest.raises(Exception, match="not seen"):
            model.transform(spark.createDataFrame([(unseen,)], "c STRING")).collect()


def test_bad_input_fails_before_any_job(spark):
    numbers = spark.createDataFrame([(1,)], "c INT")
    with pytest.raises(TypeError):
        CategoryIndexer(inputCol="c", outputCol="i").fit(numbers)
    with pytest.raises(ValueError):
        CategoryIndexer(inputCol="missing", outputCol="i").fit(numbers)


def test_model_keeps_its_columns_and_copies(spark, scratch):
    df = spark.createDataFrame([("a",), ("b",)], "c STRING")
    model = CategoryIndexer(inputCol="c", outputCol="i").fit(df)
    assert (model.getInputCol(), model.getOutputCol()) == ("c", "i")
    copied = model.copy({model.outputCol: "j"})
    assert copied.transform(df).columns == ["c", "j"]
    model.write().save(f"{scratch}/index")
    loaded = CategoryIndexModel.load(f"{scratch}/index")
    assert (loaded.getInputCol(), loaded.getOutputCol()) == ("c", "i")
    assert sorted(loaded.transform(df).collect()) == sorted(model.transform(df).collect())


def test_salted_join_matches_broadcast_join_on_a_skewed_key(spark):
    # Made-up keys: one key holds a third of the rows, null is frequent, the rest form a long tail.
    rows = [("hot",)] * 3000 + [(None,)] * 800 + [(f"k{i % 997}",) for i in range(5200)]
    df = spark.createDataFrame(rows, "key STRING").withColumn("row", F.monotonically_increasing_id())
    small = CategoryIndexer(inputCol="key", outputCol="i").fit(df)
    salted = CategoryIndexer(inputCol="key", outputCol="i", broadcastLimit=10, hotShare=0.05).fit(df)
    assert not salted._broadcastable()
    assert {h[0] for h in salted.hot} == {"hot", None}
    a = small.transform(df).select("row", "key", "i")
    b = salted.transform(df).select("row", "key", "i")
    assert a.count() == b.count() == len(rows)
    _numbering_ok([(r["key"], r["i"]) for r in b.collect()])
    # The numbering itself may differ between fits; the grouping of rows may not.
    ga = Counter(frozenset(x) for x in _groups(a))
    gb = Counter(frozenset(x) for x in _groups(b))
    assert ga == gb


def test_salted_join_spreads_hot_rows_over_partitions(spark):
    # Made-up keys: one key holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"k{i % 997}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "key STRING").withColumn("row", F.monotonically_increasing_id())
    model = CategoryIndexer(inputCol="key", outputCol="i", broadcastLimit=10, hotShare=0.05).fit(df)
    previous = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = model.transform(df)
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [__key" in plan
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 3000
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def _groups(df):
    by_index = {}
    for r in df.collect():
        by_index.setdefault(r["i"], set()).add(r["row"])
    return by_index.values()


def test_parse_and_index_job(spark, sf01):
    out = parsing.parse_and_index_languages(spark, sf01)
    assert out.columns[-1] == "category_index"
    assert out.count() == parsing.parse_tweets(spark, sf01).count()
    _numbering_ok([(r["lang"], r["category_index"]) for r in out.select("lang", "category_index").collect()])


def test_index_queries_follow_the_laws(spark, odd):
    lines = landed_lines(spark, odd)
    applied = indexing.apply_category_index(spark, odd)
    assert applied.count() == lines.count()
    _numbering_ok([(r["lang"], r["lang_index"]) for r in applied.collect()])
    authors = indexing.index_author_keys(spark, odd)
    assert authors.count() == lines.count()
    _numbering_ok([(r["partition_key"], r["author_index"]) for r in authors.collect()])
    every = indexing.index_all_languages(spark, odd).collect()
    _numbering_ok([(r["label"], r["label_index"]) for r in every])
    assert sum(r["n_rows"] for r in every) == parsing.parse_all_languages(spark, odd).count()
    fitted = indexing.fit_category_index(spark, odd).collect()
    assert {r["label"] for r in fitted} == {"en", "es"}


def test_reapplied_index_fails_or_numbers_later_rows(spark, sf01):
    out = indexing.reapply_saved_language_index(spark, sf01)
    later = parsing.parse_tweets(spark, sf01).filter(F.col("arrived_at") >= F.lit("2026-03-15T00:00:00Z").cast("timestamp"))
    assert out.count() == later.count()
    _numbering_ok([(r["lang"], r["category_index"]) for r in out.collect()])


def test_numbers_do_not_depend_on_partitioning(spark, odd):
    lines = landed_lines(spark, odd).select("line_id", "partition_key")
    model = CategoryIndexer(inputCol="partition_key", outputCol="i").fit(lines)
    a = Counter(tuple(r) for r in model.transform(lines).collect())
    b = Counter(tuple(r) for r in model.transform(lines.repartition(7, "line_id")).collect())
    assert a == b


def test_numbers_follow_sorted_values_with_null_last(spark):
    fit_on = spark.createDataFrame([("es",), ("en",), (None,), ("es",)], "category STRING")
    model = CategoryIndexer(inputCol="category", outputCol="idx").fit(fit_on)
    apply_to = spark.createDataFrame([("en",), ("es",), (None,)], "category STRING")
    assert sorted((r["category"] or "", r["idx"]) for r in model.transform(apply_to).collect()) == [
        ("", 2.0), ("en", 0.0), ("es", 1.0)
    ]


def test_numbering_is_the_same_on_any_layout(spark, odd):
    keys = landed_lines(spark, odd).select("partition_key")
    a = {r["label"]: r["label_index"] for r in CategoryIndexer(inputCol="partition_key", outputCol="i").fit(keys).labels_table().collect()}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {
            r["label"]: r["label_index"]
            for r in CategoryIndexer(inputCol="partition_key", outputCol="i").fit(keys.repartition(11)).labels_table().collect()
        }
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert a == b
    ordered = sorted(a, key=lambda k: (k is None, (k or "").encode()))
    assert [a[k] for k in ordered] == [float(i) for i in range(len(ordered))]
