"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when

from claimcast.operators import encoding
from claimcast.operators.features import Features
from claimcast.operators.joins import ROWS_PER_HOT_KEY
from claimcast.operators.letters import count_citations, with_citations
from claimcast.operators.ordering import RANGE_COLUMN, ROWS_PER_RANGE, with_score_ranges
from claimcast.plans import evaluation, inputs, letters


def get_final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split(r"^\+- == Initial Plan ==", plan, flags=re.MULTILINE)[0]


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize("identical", [False, True])
def test_skewed_join_key_is_distributed_across_partitions(
    spark, configure, hot_key, identical
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    is_hot = rand(0) < 1 / 3
    df = spark.range(0, 300_000, numPartitions=32).select(
        when(is_hot, hot_key).otherwise(col("id")).alias("app_id"),
        lit(0 if identical else col("id")).alias("payload"),
    )
    joined_df = with_citations(df, count_citations(df))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 30_000
    unsalted_df = with_citations(df, count_citations(df), hot_keys=())
    assert joined_df.exceptAll(unsalted_df).isEmpty()


def test_application_table_aggregates_before_every_shuffle_but_one(
    spark, configure, small_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_final_plan(inputs.load_applications(spark, small_dir))
    assert plan.count("FileScan") == 3
    assert plan.count("Exchange hashpartitioning") == 4
    assert len(re.findall(r"Aggregate\(.*partial_", plan)) == 3
    assert "Window" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize("rows_per_hot_key", [2, 50_000])
def test_scans_prune_unused_columns(spark, configure, small_dir, rows_per_hot_key):
    configure(
        {"spark.sql.maxMetadataStringLength": 2000, ROWS_PER_HOT_KEY: rows_per_hot_key}
    )
    plan = get_final_plan(inputs.load_applications(spark, small_dir))
    assert "ReadSchema: struct<app_id:bigint>" in plan
    assert not re.search("claim_numbers|loaded_at|signature_type", plan)


def test_prediction_filters_are_pushed_down(spark, configure, small_dir):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    plan = get_final_plan(evaluation.approx_roc_curve(spark, small_dir))
    assert "EqualTo(split,test)" in plan and "EqualTo(stage,final)" in plan


def test_preview_filters_large_tables_with_broadcast_semi_joins(
    spark, configure, small_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_final_plan(letters.preview_rows(spark, small_dir))
    assert len(re.findall(r"BroadcastHashJoin .*LeftSemi", plan)) == 2


def test_encoder_broadcasts_small_vocabularies_and_salts_large_ones(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, ROWS_PER_HOT_KEY: 100})
    df = spark.range(3000).selectExpr(
        "id", "string(id % 5) AS few", "string(if(id % 3 = 0, 0, id)) AS many"
    )
    encoder = encoding.Encoder.fit(df, Features(("few", "many"), ()))
    expected = sorted(encoder.with_indexes(df).collect())
    monkeypatch.setattr(encoding, "MOST_BROADCAST_BYTES", 1000)
    plan = get_final_plan(encoder.with_indexes(df))
    assert re.search(r"BroadcastHashJoin \[few", plan) and re.search(
        r"SortMergeJoin \[many#\d+, _salt", plan
    )
    assert sorted(encoder.with_indexes(df).collect()) == expected


def test_roc_curve_avoids_recomputation(spark, small_dir):
    plan = (
        evaluation.roc_curve(spark, small_dir)
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    assert plan.count("FileScan") <= 2 and plan.count("Window [") <= 2


def test_skewed_scores_produce_balanced_ranges(spark, configure):
    configure({ROWS_PER_RANGE: 2000})
    skewed_df = (
        spark.range(40_000)
        .select((0.5 + rand(3) ** 4 * 1e-6).alias("score"))
        .distinct()
    )
    range_sizes = [
        row["count"]
        for row in with_score_ranges(skewed_df).groupBy(RANGE_COLUMN).count().collect()
    ]
    assert len(range_sizes) >= 15 and max(range_sizes) < 4000
