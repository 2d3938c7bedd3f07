import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, rand

from claimcast.operators import metrics
from claimcast.operators.ordering import ROWS_PER_RANGE
from tests.support import pairwise_auc

SCHEMA = "label int, score double"


@pytest.fixture(params=[1, 3, 1000], ids="{} scores per range".format)
def scored(spark, configure, request):
    configure({ROWS_PER_RANGE: request.param})
    rows = [
        (1, 0.9),
        (0, 0.8),
        (1, 0.8),
        (1, 0.5),
        (0, 0.4),
        (0, 0.3),
        (0, 0.2),
        (1, 0.1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_metrics_match_known_values(scored):
    actual = metrics.evaluate(scored).first()
    assert (actual.tp, actual.fp, actual.fn, actual.tn) == (2, 1, 2, 3)
    expected = {
        "accuracy": 5 / 8,
        "precision": 2 / 3,
        "recall": 1 / 2,
        "f1": 4 / 7,
        "roc_auc": 21 / 32,
        "pr_auc": 35 / 48,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_roc_curve_drops_collinear_points_and_preserves_auc(scored):
    roc_df = metrics.roc_points(scored)
    assert roc_df.drop("area").orderBy("point").collect() == [
        (0, math.inf, 0, 0),
        (1, 0.9, 0, 0.25),
        (2, 0.8, 0.25, 0.5),
        (3, 0.5, 0.25, 0.75),
        (4, 0.2, 1, 0.75),
        (5, 0.1, 1, 1),
    ]
    assert (
        roc_df.first().area
        == metrics.trapezoid_area(roc_df, "fpr", "tpr").first().area
        == 21 / 32
    )


def test_ratio_metrics_for_large_confusion_matrix(spark):
    cell_counts = [
        (0, 0.0, 311_388),
        (0, 1.0, 75_515),
        (1, 0.0, 7_396),
        (1, 1.0, 43_309),
    ]
    df = spark.createDataFrame(cell_counts, f"{SCHEMA}, n int").selectExpr(
        "*", "explode(sequence(1, n))"
    )
    actual = (
        metrics.evaluate(df).select("accuracy", "precision", "recall", "f1").first()
    )
    assert actual == (
        354_697 / 437_608,
        43_309 / 118_824,
        43_309 / 50_705,
        86_618 / 169_529,
    )


def test_single_class_returns_null_auc_empty_curve_and_zero_ratios(spark):
    negatives_df = spark.createDataFrame([(0, 0.2), (0, 0.5)], SCHEMA)
    metrics_df = metrics.evaluate(negatives_df).select(
        "roc_auc", "pr_auc", "precision", "recall", "f1"
    )
    assert metrics_df.first() == (None, 0, 0, 0, 0)
    assert metrics.roc_points(negatives_df).isEmpty()


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(
            st.integers(0, 1), st.floats(0, 1) | st.sampled_from([0.0, 0.5, 1.0])
        ),
        max_size=40,
    )
)
def test_auc_matches_pairwise_reference(spark, configure, rows):
    configure({ROWS_PER_RANGE: 4})
    expected = pairwise_auc([label for label, _ in rows], [score for _, score in rows])
    actual = metrics.evaluate(spark.createDataFrame(rows, SCHEMA)).first()
    assert actual.roc_auc == pytest.approx(expected)


def test_auc_matches_spark_ml(spark, configure):
    configure({ROWS_PER_RANGE: 1000})
    df = spark.range(50_000).select(rand(1).alias("score"), rand(2).alias("luck"))
    df = df.withColumn("label", (col("score") > col("luck")).cast("int"))
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(df)
    assert metrics.evaluate(df).first().roc_auc == pytest.approx(expected, abs=1e-10)


def test_log_loss_stays_finite_for_extreme_margins(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (0, 2.0), (1, -1000.0), (1, 1000.0)], "label int, m double"
    )
    losses = [row[0] for row in df.select(metrics.log_loss(col("m"))).collect()]
    assert losses == pytest.approx([math.log(2), math.log(1 + math.exp(2)), 1000, 0])
