"""Tests for the random forest and gradient boosting learners."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql.functions import col

from claimcast.models.learners import TREE_BINS, Boosting, Forest, PipelineLearner
from claimcast.models.preprocessing import PASSTHROUGH
from claimcast.operators.features import Features
from claimcast.workspace import materialize
from tests.support import pairwise_auc

FEATURES = Features(("unit", "code"), ("letters", "flag", "offset"))


def generate_rows(size: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "app_id": np.arange(size) + seed * size,
            "unit": rng.choice(["a", "b", "c", "", "nan"], size),
            "code": rng.integers(30, size=size).astype(str),
            "letters": rng.integers(40, size=size).astype(float),
            "flag": rng.choice([0, 1, np.nan], size),
            "offset": rng.integers(-5, 5, size=size).astype(float),
        }
    )
    log_odds = (
        (pdf.letters - 25) / 10
        + 2 * ((pdf.unit == "b") & (pdf.offset < 0))
        + pdf.flag.isna()
    )
    return pdf.assign(label=(rng.logistic(size=size) < log_odds).astype("int32"))


def to_spark_df(spark, rows: pd.DataFrame):
    return materialize(spark.createDataFrame(pa.Table.from_pandas(rows)))


def scores(model, rows) -> np.ndarray:
    return model.score(rows).orderBy("app_id").toArrow()["score"].to_numpy()


@pytest.fixture(scope="module")
def rows():
    return generate_rows(1500, seed=1)


@pytest.fixture(scope="module")
def train(spark, rows):
    return to_spark_df(spark, rows)


def test_boosting_with_paired_encoding_matches_one_hot(spark, train):
    one_hot_learner = PipelineLearner(
        (GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, maxBins=TREE_BINS),)
    )
    one_hot_model, paired_model = (
        learner.fit(train, FEATURES) for learner in (one_hot_learner, Boosting(10, 3))
    )
    assert [
        model.classifier.stages[-1].numFeatures
        for model in (one_hot_model, paired_model)
    ] == [5 + 30 + 3, 3 + 15 + 3]
    assert scores(paired_model, train) == pytest.approx(
        scores(one_hot_model, train), abs=1e-9
    )
    holdout_df = to_spark_df(spark, generate_rows(500, seed=2).assign(code="new"))
    # Splits that are equivalent on the training data may route a held-out row differently.
    assert (
        np.isclose(
            scores(paired_model, holdout_df),
            scores(one_hot_model, holdout_df),
            rtol=0,
            atol=1e-9,
        ).mean()
        > 0.95
    )


@pytest.mark.parametrize("n_levels", [1, 2, 5, 6])
def test_paired_encoding_splits_match_one_hot_indicators(spark, n_levels):
    df = spark.range(n_levels + 1).selectExpr("id app_id", "string(id) code")
    encoding = PASSTHROUGH.fit(
        df.where(col("app_id") < n_levels), Features(("code",), ())
    )
    for row in encoding.with_vectors(df).collect():
        indicators = [
            flag
            for value in row.paired_features.toArray()
            for flag in (value < 0, value > 0)
        ]
        assert indicators[:n_levels] == row.features.toArray().tolist() and not any(
            indicators[n_levels:]
        )


def test_bins_adapt_to_small_magnitude_values(spark):
    rates = np.random.default_rng(0).normal(size=3000) * 1e-4
    labels = (rates > 2e-5).astype("int32")
    df = to_spark_df(
        spark,
        pd.DataFrame(
            {
                "app_id": np.arange(len(rates)),
                "unit": "a",
                "rate": rates,
                "label": labels,
            }
        ),
    )
    model = Boosting(1, 1).fit(df, Features(("unit",), ("rate",)))
    assert model.classifier.stages[-1].getMaxBins() == 256
    assert pairwise_auc(labels, scores(model, df)) > 0.99


def test_forest_grows_to_full_depth_with_sqrt_feature_subsets(spark, rows, train):
    model = Forest(n_trees=30).fit(train, FEATURES)
    forest = model.classifier.stages[-1]
    assert (
        forest.getFeatureSubsetStrategy() == "sqrt"
        and forest.getBootstrap()
        and forest.getMaxDepth() == 30
    )
    assert max(tree.depth for tree in forest.trees) > 25
    holdout_pdf = generate_rows(1500, seed=2)
    assert pairwise_auc(rows.label, scores(model, train)) > 0.98
    assert (
        pairwise_auc(holdout_pdf.label, scores(model, to_spark_df(spark, holdout_pdf)))
        > 0.7
    )


@pytest.mark.parametrize(
    "learner", [Forest(3, 4), Boosting(3, 3, subsample=0.5)], ids=["forest", "boosting"]
)
def test_trees_are_independent_of_partitioning(train, learner):
    baseline, repartitioned = (
        learner.fit(df, FEATURES) for df in (train, train.repartition(5, "letters"))
    )
    assert (scores(baseline, train) == scores(repartitioned, train)).all()


@pytest.fixture
def tasks_of(monkeypatch):
    """Simulate six cores and return a function that records input partition counts for calls to a Spark ML method."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", 6)

    def record_partition_counts(stage: type, method: str) -> list[int]:
        original, counts = getattr(stage, method), []
        monkeypatch.setattr(
            stage,
            method,
            lambda self, df: counts.append(df.rdd.getNumPartitions())
            or original(self, df),
        )
        return counts

    return record_partition_counts


def make_sequential_df(spark, size: int):
    return spark.range(size, numPartitions=8).selectExpr(
        "id app_id", "id % 10 letters", "int(id % 10 > 6) label"
    )


@pytest.mark.parametrize(
    ("size", "given", "n_tasks"),
    [(200_000, {}, 6), (400_000, {}, 6), (99_000, {"cores": 3}, 3)],
)
def test_large_forest_task_count_does_not_grow_with_row_count(
    spark, tasks_of, size, given, n_tasks
):
    df = make_sequential_df(spark, size)
    partition_counts = tasks_of(RandomForestClassifier, "_fit")
    model = Forest(2, 2, **given).fit(df, Features((), ("letters",)))
    assert partition_counts == [n_tasks]
    assert model.score(df).where("prediction = label").count() == size


def test_boosting_handles_high_cardinality_feature(spark):
    df = spark.range(9000).selectExpr(
        "id app_id", "string(if(id % 3 = 0, 0, id)) code", "int(id % 3 = 0) label"
    )
    model = Boosting(2, 2).fit(materialize(df), Features(("code",), ()))
    assert model.encoding.encoder.width == 6001
    assert model.score(df).where("prediction != label").isEmpty()


@pytest.mark.parametrize(
    "changes",
    [{"n_estimators": 0}, {"max_depth": 0}, {"subsample": 0.0}, {"subsample": 1.5}],
)
def test_rejects_invalid_hyperparameters(changes):
    with pytest.raises(ValueError):
        replace(Boosting(), **changes)
