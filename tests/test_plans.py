"""Plan shape: pruned scans, one JSON parse per line, no Python evaluation, stages that compose."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel

from feedlang.operators import records
from feedlang.operators.indexer import CategoryIndexer
from feedlang.operators.parser import FeedRecordParser
from feedlang.plans import classification, parsing, profiling, text_features
from feedlang.sources.tables import landed_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_the_columns_a_job_uses(spark, sf01):
    plan = _plan(profiling.kept_rows_by_hour(spark, sf01))
    assert "ReadSchema: struct<arrived_at:timestamp,value:string>" in plan
    plan = _plan(parsing.encode_language_label(spark, sf01))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan


def test_jobs_run_without_python_evaluation(spark, sf01):
    for df in (
        parsing.extract_top_level_fields(spark, sf01),
        profiling.extraction_outcomes_by_file(spark, sf01),
        text_features.hash_term_counts(spark, sf01),
        text_features.top_tokens_by_language(spark, sf01),
        classification.predict_language(spark, sf01),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert plan.count("from_json(ArrayType") <= 1


def test_filters_reuse_the_single_parse(spark, sf01):
    df = records.parse_records(landed_lines(spark, sf01))
    plan = _plan(df)
    assert plan.count("from_json(") == 1
    assert plan.count("lengthOfJsonArray") == 1


def test_top_k_limits_each_task_before_the_shuffle(spark, sf01):
    plan = _plan(text_features.top_tokens_by_language(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_parser_and_indexer_form_a_pipeline(spark, sf01, scratch):
    lines = landed_lines(spark, sf01)
    pipeline = Pipeline(stages=[FeedRecordParser(), CategoryIndexer(inputCol="lang", outputCol="categoryIndex")])
    model = pipeline.fit(lines)
    out = model.transform(lines)
    assert out.columns == list(lines.columns) + ["tweet", "lang", "categoryIndex"]
    assert out.count() == records.parse_records(lines).count()
    model.write().save(f"{scratch}/pipeline")
    again = PipelineModel.load(f"{scratch}/pipeline").transform(lines)
    assert sorted(again.select("line_id", "categoryIndex").collect()) == sorted(
        out.select("line_id", "categoryIndex").collect()
    )


def test_dedupe_plans_a_hash_aggregate(spark, sf01):
    plan = _plan(records.dedupe_lines(landed_lines(spark, sf01)))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_first_copy_keeps_one_row_per_key_per_task(spark):
    df = spark.createDataFrame([(1, "a", "t1"), (2, "a", "t2"), (3, None, "t1")], "line_id LONG, id_str STRING, at STRING")
    plan = _plan(records.first_copy_per_key(df, "id_str", ["at", "line_id"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_author_shares_parse_once(spark, sf01):
    df = profiling.author_concentration(spark, sf01)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert final.count("from_json(") == 1
