"""Tests for sparse boosting, which aggregates only non-zero entries when training on large datasets."""

import pickle
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col, lit

from claimcast.models import diagnostics, learners, sparse_boosting
from claimcast.models.binning import Bins, stored_entries
from claimcast.models.fitted import Model
from claimcast.models.learners import TREE_BINS, Boosting
from claimcast.models.preprocessing import PASSTHROUGH, Preprocessing
from claimcast.operators.features import Features
from tests.test_trees import FEATURES, generate_rows, to_spark_df, scores


@pytest.fixture(scope="module")
def train(spark):
    """Build data with hundreds of categories and a mixed-sign numeric feature with more distinct values than bins."""
    pdf = generate_rows(3000, seed=1)
    rng = np.random.default_rng(0)
    code = rng.integers(600, size=len(pdf)).astype(str)
    offset = pdf.offset + rng.random(len(pdf))
    return to_spark_df(spark, pdf.assign(code=code, offset=offset))


@pytest.fixture
def as_large(monkeypatch):
    """Return a function that fits a learner on a small dataset using the large-dataset code path."""

    def fit(learner: Boosting, df) -> Model:
        with monkeypatch.context() as patch:
            patch.setattr(learners, "_LARGE_BOOSTING_ROWS", 0)
            return learner.fit(df, FEATURES)

    return fit


def test_large_fit_uses_sparse_path_and_learns_rare_categories(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "_fit", lambda *args: pytest.fail("This fit visits every zero.")
    )
    df = spark.range(300_000).selectExpr(
        "id app_id", "string(if(id < 4, ~id, id % 50)) code", "int(id < 4) label"
    )
    model = Boosting(1, 4).fit(df, Features(("code",), ()))
    assert model.score(df).filter("prediction != label").isEmpty()


@pytest.mark.parametrize(
    "learner",
    [
        Boosting(4, 3, learning_rate=0.1),
        Boosting(3, 8, min_leaf_rows=20, positive_weight=None),
        Boosting(
            3,
            5,
            gamma=60.0,
            min_leaf_rows=20,
            preprocessing=Preprocessing(True, replaces=FEATURES.categories),
        ),
    ],
    ids=["shallow", "deep and weighted", "pruned on dense vectors"],
)
def test_scores_match_spark_ml(train, as_large, learner):
    expected = scores(learner.fit(train, FEATURES), train)
    assert scores(as_large(learner, train), train) == pytest.approx(expected, abs=1e-9)


def test_reloaded_model_learning_curve_matches_spark_ml(
    spark, train, as_large, tmp_path
):
    as_large(Boosting(3, 2), train).save(tmp_path)
    models = Model.load(spark, tmp_path), Boosting(3, 2).fit(train, FEATURES)
    actual, expected = (
        diagnostics.learning_curve(model, train, train).orderBy("n_rounds")
        for model in models
    )
    assert np.array(actual.collect()) == pytest.approx(np.array(expected.collect()))


def test_subsampling_is_per_tree_and_independent_of_partitioning(
    train, as_large, tmp_path
):
    baseline, repartitioned = (
        as_large(Boosting(3, 2, subsample=0.6), df)
        for df in (train, train.repartition(5, "unit"))
    )
    assert (scores(baseline, train) == scores(repartitioned, train)).all()
    baseline.classifier.stages[-1].save(str(tmp_path / "trees"))
    roots_df = train.sparkSession.read.parquet(str(tmp_path / "trees" / "data")).filter(
        "nodeData.id = 0"
    )
    sample_sizes = [row.nodeData.rawCount for row in roots_df.collect()]
    assert len(set(sample_sizes)) == 3 and sample_sizes == pytest.approx(
        [1800] * 3, abs=100
    )


def test_small_passes_and_checkpoints_preserve_scores_and_leave_no_files(
    spark, train, as_large, monkeypatch
):
    expected = scores(as_large(Boosting(3, 3), train), train)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    monkeypatch.setattr(sparse_boosting, "_MOST_SUMS_PER_PASS", 1)
    monkeypatch.setattr(sparse_boosting, "_TREES_PER_CHECKPOINT", 1)
    assert scores(as_large(Boosting(3, 3), train), train) == pytest.approx(
        expected, abs=1e-12
    )
    assert set(checkpoint_dir.glob("rdd-*")) <= existing_checkpoints


def test_binned_row_size_is_independent_of_cardinality(train):
    encoded_df = PASSTHROUGH.fit(train, FEATURES).with_vectors(train)
    entries_df = encoded_df.select(
        col("app_id").alias("key"),
        lit(1.0).alias("weight"),
        *stored_entries("features"),
    )
    bins = Bins.fit(entries_df, len(encoded_df.first().features), 3000, TREE_BINS)
    table = entries_df.toArrow()
    _, packed = bins.pack(
        table["indices"].combine_chunks(), table["values"].combine_chunks()
    )
    assert bins.width > 500 and packed.shape == (len(FEATURES.names), 3000)
    assert np.bincount(bins.feature).max() == TREE_BINS


def test_binary_features_are_bundled_losslessly():
    flags = np.random.default_rng(0).integers(2, size=(16, 1000))
    bins = Bins(np.arange(16).repeat(2), np.tile([0.5, np.inf], 16))
    packed = np.where(flags, 2 * np.arange(16)[:, None] + 1, len(bins.upper)).astype(
        np.uint8
    )
    bundles = bins.bundle(np.arange(16), packed)
    assert bundles.codes.shape == (2, 1000)
    assert (
        bundles.bins[bundles.place[:, None], bundles.codes[bundles.bundle]] == packed
    ).all()


def test_aggregation_pass_sends_only_non_empty_bins(spark, monkeypatch):
    tree_reduce, results = RDD.treeReduce, []
    monkeypatch.setattr(
        RDD,
        "treeReduce",
        lambda *args: results.append(tree_reduce(*args)) or results[-1],
    )
    df = spark.range(50_000).selectExpr(
        "id app_id", "string(id % 2000) code", "int(id % 2000 < 3) label"
    )
    model = Boosting(1, 3).fit(df, Features(("code",), ()))
    root_size, *deeper_level_sizes = (
        len(pickle.dumps(histogram)) for histogram in results
    )
    assert len(deeper_level_sizes) == 2 and max(deeper_level_sizes) < root_size / 50
    assert model.score(df).filter("prediction != label").isEmpty()


def test_large_fit_on_all_zero_features_returns_constant_score(spark):
    df = spark.range(50_000).selectExpr("id app_id", "0D letters", "int(id % 2) label")
    model = Boosting(2, 3).fit(df, Features((), ("letters",)))
    assert model.score(df).select("score").distinct().collect() == [(0.5,)]


def test_large_weights_sum_exactly_regardless_of_task_count(
    train, as_large, monkeypatch
):
    learner = Boosting(3, 3, min_leaf_rows=20, positive_weight=1000.3)
    expected = scores(as_large(learner, train), train)
    assert expected == pytest.approx(
        scores(learner.fit(train, FEATURES), train), abs=1e-9
    )
    monkeypatch.setattr(learners, "_MOST_BOOSTED_ROWS_PER_TASK", 300)
    monkeypatch.setattr(sparse_boosting, "_MOST_TASKS_PER_MERGE", 4)
    assert (scores(as_large(learner, train), train) == expected).all()
