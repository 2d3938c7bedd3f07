"""Tests for the per-round learning curve of a boosted model."""

import pytest
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql.functions import lit

from claimcast.models import diagnostics
from claimcast.models.learners import Boosting
from tests.support import pairwise_auc
from tests.test_trees import FEATURES, generate_rows, to_spark_df, scores


def test_evaluates_every_round_without_per_tree_transforms(spark, monkeypatch):
    valid_rows = generate_rows(400, seed=2)
    train_df = to_spark_df(spark, generate_rows(800, seed=1))
    valid_df = to_spark_df(spark, valid_rows)
    model = Boosting(5, 4, min_leaf_rows=40).fit(train_df, FEATURES)
    monkeypatch.setattr(
        DecisionTreeRegressionModel,
        "_transform",
        lambda *args: pytest.fail("A tree was applied."),
    )
    curve = (
        diagnostics.learning_curve(model, train_df, valid_df)
        .orderBy("n_rounds")
        .toPandas()
    )
    assert curve[["n_rounds", "n_train", "n_valid"]].values.tolist() == [
        [n, 800, 400] for n in range(1, 6)
    ]
    for losses, df in ((curve.train_loss, train_df), (curve.valid_loss, valid_df)):
        encoded = model.encoding.with_vectors(df).withColumn("weight", lit(1.0))
        # Spark ML reports twice the log loss.
        assert (2 * losses).tolist() == pytest.approx(
            model.classifier.stages[-1].evaluateEachIteration(encoded)
        )
    assert curve.valid_auc.iloc[-1] == pytest.approx(
        pairwise_auc(valid_rows.label, scores(model, valid_df))
    )
