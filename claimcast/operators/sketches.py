"""Approximate ROC metrics from quantile sketches, with one scan and two small sketches shuffled per group.

Each class's scores are approximated by ``NUM_QUANTILES`` evenly spaced quantiles. The resulting
CDF is within ``1 / (2 * NUM_QUANTILES) + 1 / SKETCH_ACCURACY`` = 0.00175 of the true one at every
score, so the ROC-AUC error is at most 0.0035. Unlike fixed bins, quantiles adapt to the
distribution, so the bound also holds for clustered or tied scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    sequence,
    when,
)

NUM_QUANTILES = 400
SKETCH_ACCURACY = 2000
CURVE_STEPS = 100


def estimate_roc_auc(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact class counts and an approximate ``roc_auc``, which is null for single-class groups."""

    def add_concordant_pairs(acc: Column, score: Column) -> Column:
        n_below = _count_leading(col("negatives"), lambda x: x < score)
        n_at_or_below = _count_leading(col("negatives"), lambda x: x <= score)
        return acc + (n_below + n_at_or_below) / 2

    roc_auc = aggregate("positives", lit(0.0), add_concordant_pairs) / NUM_QUANTILES**2
    return _compute_class_quantiles(predictions_df, by).select(
        *by,
        "n_positive",
        "n_negative",
        when(_has_both_classes(), roc_auc).alias("roc_auc"),
    )


def estimate_roc_points(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the true-positive rate at evenly spaced false-positive rates for groups with both classes."""
    point = col("point")
    true_negatives = NUM_QUANTILES - point * (NUM_QUANTILES // CURVE_STEPS)
    threshold = get("negatives", true_negatives - 1)
    false_negatives = _count_leading(col("positives"), lambda score: score <= threshold)
    return (
        _compute_class_quantiles(predictions_df, by)
        .filter(_has_both_classes())
        .withColumn("point", explode(sequence(lit(0), lit(CURVE_STEPS))))
        .select(
            *by,
            "point",
            (point / CURVE_STEPS).alias("fpr"),
            (1 - false_negatives / NUM_QUANTILES).alias("tpr"),
        )
    )


def _compute_class_quantiles(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    midpoints_sql = ", ".join(
        f"{(index + 0.5) / NUM_QUANTILES}D" for index in range(NUM_QUANTILES)
    )
    midpoints = expr(f"array({midpoints_sql})")
    is_positive = col("label") == 1
    score = col("score")
    return predictions_df.groupBy(*by).agg(
        count_if(is_positive).alias("n_positive"),
        count_if(~is_positive).alias("n_negative"),
        percentile_approx(when(is_positive, score), midpoints, SKETCH_ACCURACY).alias(
            "positives"
        ),
        percentile_approx(when(~is_positive, score), midpoints, SKETCH_ACCURACY).alias(
            "negatives"
        ),
    )


def _has_both_classes() -> Column:
    return (col("n_positive") > 0) & (col("n_negative") > 0)


def _count_leading(quantiles: Column, predicate) -> Column:
    """Count the leading elements of an ascending array that satisfy ``predicate``, using binary search."""
    strides = lit([1 << bit for bit in reversed(range(NUM_QUANTILES.bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return when(
            predicate(get(quantiles, count + stride - 1)), count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
