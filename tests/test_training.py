"""Tests for single-model training jobs with their full settings."""

import threading

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Estimator, PipelineModel

from claimcast.models.fitted import Model
from claimcast.models.learners import (
    Boosting,
    ClassCounts,
    Forest,
    Logistic,
    SingleClassError,
    PipelineLearner,
)
from claimcast.plans import features, inputs
from claimcast.session import run_concurrently
from tests.support import assert_same_rows, make_letter, write_tables

QUICK_LEARNERS = pytest.mark.parametrize(
    "learner",
    [Logistic(), Forest(5, max_depth=4), Boosting(5, 3)],
    ids=["logistic", "forest", "boosting"],
)


@QUICK_LEARNERS
def test_scores_are_unchanged_after_reload_and_repartition(
    spark, messy_dir, tmp_path, learner
):
    dataset = inputs.load_dataset(spark, messy_dir)
    model = learner.fit(dataset.train, dataset.features)
    model.save(tmp_path)
    expected = model.score(dataset.rows).toArrow()
    assert expected["score"].null_count == 0
    assert_same_rows(
        Model.load(spark, tmp_path).score(dataset.rows.repartition(40)), expected
    )


@QUICK_LEARNERS
def test_fit_rejects_single_class_data(spark, messy_dir, learner):
    dataset = inputs.load_dataset(spark, messy_dir)
    with pytest.raises(SingleClassError):
        learner.fit(dataset.train.filter("label = 0"), dataset.features)


@pytest.mark.parametrize(
    "learner", [Logistic(), Forest(20, 3), Boosting(20, 3, subsample=0.3)]
)
def test_fit_succeeds_with_two_rows(spark, tmp_path, learner):
    letters = [make_letter(1, "a"), make_letter(2, "b", allowed_claims=1)]
    dataset = inputs.load_dataset(spark, write_tables(tmp_path, office_actions=letters))
    scored_rows = (
        learner.fit(dataset.rows, dataset.features).score(dataset.rows).collect()
    )
    assert scored_rows[0].score == scored_rows[1].score and 0 < scored_rows[0].score < 1


@pytest.mark.parametrize(
    ("tasks_per_core", "patience", "side_by_side"), [(1, 120, True), (2, 5, False)]
)
def test_fits_run_concurrently_unless_they_saturate_cluster(
    spark, monkeypatch, tasks_per_core, patience, side_by_side
):
    barrier = threading.Barrier(2, timeout=patience)
    results = []

    class BarrierEstimator(Estimator):
        def _fit(self, df):
            try:
                barrier.wait()
                results.append((True, df.count()))
            except threading.BrokenBarrierError:
                results.append((False, df.count()))
            return PipelineModel([])

    monkeypatch.setattr(
        PipelineLearner,
        "_n_tasks",
        lambda *args: tasks_per_core * spark.sparkContext.defaultParallelism,
    )
    train_df = spark.range(10).selectExpr(
        "id app_id", "int(id % 2) label", "id features"
    )
    run_concurrently(
        spark,
        lambda df: PipelineLearner((BarrierEstimator(),)).fit_encoded(
            df, ClassCounts(5, 5)
        ),
        [train_df] * 2,
    )
    assert results == [(side_by_side, 10)] * 2
