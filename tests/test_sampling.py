from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, desc, lit

from claimcast.operators import sampling
from claimcast.plans import inputs, samples


def labelled(spark, negatives, positives):
    label = (col("id") >= negatives).cast("int").alias("label")
    return spark.range(negatives + positives).select(col("id").alias("app_id"), label)


def count_by_split_and_label(df, split_col) -> Counter:
    return Counter(
        {
            (value, label): n
            for value, label, n in df.groupBy(split_col, "label").count().collect()
        }
    )


@pytest.mark.parametrize(
    ("negatives", "positives", "test_negatives", "test_positives"),
    [
        (90, 13, 18, 3),
        (15, 0, 3, 0),
        (1, 1, 1, 0),
        (0, 1, 0, 1),
        (0, 0, 0, 0),
        (1_934_515, 253_523, 386_903, 50_705),
    ],
)
def test_split_sizes_are_exact(
    spark, negatives, positives, test_negatives, test_positives
):
    df = labelled(spark, negatives, positives)
    counts = count_by_split_and_label(df, sampling.split_side(df))
    assert (counts["test", 0], counts["test", 1]) == (test_negatives, test_positives)
    assert counts.total() == negatives + positives


@pytest.mark.parametrize(
    ("size", "expected"),
    [(50, (44, 6)), (0, (0, 0)), (103, (90, 13)), (500, (90, 13)), (None, (90, 13))],
)
def test_subsample_sizes_are_exact(spark, size, expected):
    df = labelled(spark, 90, 13)
    counts = count_by_split_and_label(df, sampling.in_subsample(df, size))
    assert (counts[True, 0], counts[True, 1]) == expected


@pytest.mark.parametrize(
    ("negatives", "positives"), [(90, 13), (7, 2), (2, 1), (40_003, 5_004)]
)
def test_fold_sizes_match_round_robin_assignment(spark, negatives, positives):
    df = labelled(spark, negatives, positives)
    expected = Counter(
        (i % 5, int(i >= negatives)) for i in range(negatives + positives)
    )
    assert count_by_split_and_label(df, sampling.fold_number(df, 5)) == expected


def test_split_depends_on_seed_not_partitioning_or_key_order(spark):
    def get_test_ids(df, seed):
        test_df = df.filter(sampling.split_side(df, seed=seed) == "test")
        return {row.app_id for row in test_df.collect()}

    df = labelled(spark, 9000, 1000)
    baseline_ids = get_test_ids(df, 42)
    assert get_test_ids(df.orderBy(desc("app_id")).repartition(13), 42) == baseline_ids
    assert len(baseline_ids & get_test_ids(df, 43)) == pytest.approx(
        len(baseline_ids) / 5, rel=0.2
    )
    assert np.bincount(np.array(list(baseline_ids)) // 1000) == pytest.approx(
        [200] * 10, abs=50
    )


def test_split_supports_string_keys(spark):
    df = labelled(spark, 90, 13).withColumn("name", concat(lit("case-"), "app_id"))
    assert (
        count_by_split_and_label(df, sampling.split_side(df, 0.5, key="name"))[
            "test", 1
        ]
        == 7
    )


@pytest.mark.parametrize(
    ("draw", "argument"),
    [
        (sampling.split_side, 1.0),
        (sampling.in_subsample, -1),
        (sampling.fold_number, 1),
    ],
)
def test_rejects_invalid_sampling_arguments(spark, draw, argument):
    with pytest.raises(ValueError):
        draw(labelled(spark, 3, 3), argument)


def test_all_jobs_use_same_train_test_split(spark, medium_dir):
    def collect_splits(df):
        return set(df.select("app_id", "label", "split").collect())

    splits = collect_splits(samples.stratified_split(spark, medium_dir))
    folds_df = samples.stratified_folds(spark, medium_dir)
    subsamples_df = samples.stratified_subsample(spark, medium_dir)
    assert (
        splits
        == collect_splits(folds_df)
        == collect_splits(subsamples_df)
        == collect_splits(inputs.load_dataset(spark, medium_dir).labelled)
    )
    assert folds_df.filter("(split = 'test') != (fold IS NULL)").isEmpty()
    sample_counts = (
        subsamples_df.filter("chosen")
        .groupBy("requested_size", "split")
        .count()
        .collect()
    )
    n_train = sum(row.split == "train" for row in splits)
    assert sorted(sample_counts) == [
        (1_000, "train", 1_000),
        (200_000, "train", n_train),
    ]
