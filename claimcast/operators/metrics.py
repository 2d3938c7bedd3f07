"""Exact classification metrics and curves.

The input is a predictions table with a 0/1 ``label`` and a ``score`` that is neither null nor NaN (see
``filter_valid_predictions``); ``group_cols`` lists the columns that identify a model or fold.

Rows are first aggregated to class counts per distinct score, so ties add no cost. Running totals are then
partitioned by score range, so a large group does not have to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    min_by,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from claimcast.functions.columns import explode_records, coalesce_zero, ratio_or_zero
from claimcast.operators.ordering import (
    RANGE_COLUMN,
    with_score_ranges,
    compute_running_totals,
)
from claimcast.workspace import materialize

DECISION_THRESHOLD = 0.5

# Metrics in the final report, mapped to their chart display names.
REPORT_METRICS = {
    "accuracy": "Accuracy",
    "roc_auc": "ROC AUC",
    "precision": "Precision",
    "recall": "Recall",
    "f1": "F1",
}


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a score in [0, 1]; null and NaN scores are dropped."""
    return predictions.filter(col("label").isin(0, 1) & col("score").between(0.0, 1.0))


def is_predicted_positive() -> Column:
    """Return whether ``score`` exceeds the decision threshold."""
    return col("score") > DECISION_THRESHOLD


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. Supports batch and streaming input."""
    is_positive = col("label") == 1
    predicted_positive = is_predicted_positive()
    return predictions.groupBy(*group_cols).agg(
        count_if(is_positive & predicted_positive).alias("tp"),
        count_if(~is_positive & predicted_positive).alias("fp"),
        count_if(is_positive & ~predicted_positive).alias("fn"),
        count_if(~is_positive & ~predicted_positive).alias("tn"),
    )


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts; a zero denominator gives 0."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_cells(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix as four rows per group, including cells with a zero count."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    cell_rows = explode_records(
        {"label": label, "prediction": prediction, "n_rows": col(cell)}
        for cell, (label, prediction) in cells.items()
    )
    return confusion_counts(predictions, group_cols).select(*group_cols, cell_rows)


def cumulative_counts_by_threshold(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``pos`` and ``neg`` per group and distinct score, then apply ``compute_running_totals``."""
    is_positive = col("label") == 1
    counts = predictions.groupBy(*group_cols, "score").agg(
        count_if(is_positive).alias("pos"), count_if(~is_positive).alias("neg")
    )
    return compute_running_totals(with_score_ranges(counts), group_cols, ("pos", "neg"))


def evaluate(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute all metrics for each group; Catalyst prunes those the caller does not select.

    The columns are ``n_rows``, ``n_positive``, ``n_negative``, the confusion counts and their
    ratios, ``roc_auc`` (ties count as 0.5; null with only one class) and ``pr_auc`` (average precision
    without interpolation; 0 if there are no positives).
    """
    pos = col("pos")
    neg = col("neg")
    predicted_positive = is_predicted_positive()
    metrics = (
        cumulative_counts_by_threshold(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(
            coalesce_zero(F.sum(pos + neg)).alias("n_rows"),
            coalesce_zero(F.sum(pos)).alias("n_positive"),
            coalesce_zero(F.sum(neg)).alias("n_negative"),
            coalesce_zero(F.sum(when(predicted_positive, pos))).alias("tp"),
            coalesce_zero(F.sum(when(predicted_positive, neg))).alias("fp"),
            coalesce_zero(F.sum(when(~predicted_positive, pos))).alias("fn"),
            coalesce_zero(F.sum(when(~predicted_positive, neg))).alias("tn"),
            try_divide(
                F.sum(_concordant_pairs()), F.sum(pos).cast("double") * F.sum(neg)
            ).alias("roc_auc"),
            ratio_or_zero(F.sum(pos * _precision()), F.sum(pos)).alias("pr_auc"),
        )
    )
    return with_classification_metrics(metrics)


def auc_differences(paired: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compare the ROC-AUCs of ``score_a`` and ``score_b``, two scores for the same examples, in each group.

    ``std_error`` is the standard error of the AUC difference (DeLong, DeLong and Clarke-Pearson, 1988). It
    uses placement values: the fraction of the opposite class that an example is correctly ranked against.
    """
    paired = materialize(paired)
    is_positive = col("label") == 1
    unpivoted = paired.select(
        *group_cols,
        "label",
        posexplode(array("score_a", "score_b")).alias("side", "score"),
    )
    neg_placement = try_divide(col("running_pos") - col("pos") / 2, "total_pos")
    pos_placement = 1 - try_divide(col("running_neg") - col("neg") / 2, "total_neg")
    placements = array(neg_placement, pos_placement).alias("placements")
    # Both sides of these joins are materialized, so AQE can split partitions skewed by tied scores.
    lookup = materialize(
        cumulative_counts_by_threshold(unpivoted, [*group_cols, "side"]).select(
            *group_cols, "side", "score", placements
        )
    )
    for side, name in enumerate("ab"):
        side_lookup = (
            lookup.filter(col("side") == side)
            .drop("side")
            .toDF(*group_cols, f"score_{name}", name)
        )
        paired = paired.join(side_lookup, [*group_cols, f"score_{name}"]).withColumn(
            name, col(name)[col("label")]
        )
    variances = [
        try_divide(var_samp(when(in_class, col("a") - col("b"))), count_if(in_class))
        for in_class in (is_positive, ~is_positive)
    ]
    return paired.groupBy(*group_cols).agg(
        count_if(is_positive).alias("n_positive"),
        count_if(~is_positive).alias("n_negative"),
        *[avg(when(is_positive, col(name))).alias(f"auc_{name}") for name in "ab"],
        sqrt(sum(variances)).alias("std_error"),
    )


def roc_points(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve and its AUC for each group that has both classes.

    Points are numbered in descending threshold order from the origin, whose threshold is infinite.
    A point is dropped as collinear when the steps before and after it are identical.
    """
    pos, neg = col("pos"), col("neg")
    n_positive = col("total_pos")
    n_negative = col("total_neg")
    is_max_score = _n_predicted_positive() == pos + neg
    same_as_next = pos.eqNullSafe(col("next_pos")) & neg.eqNullSafe(col("next_neg"))
    steps = materialize(
        cumulative_counts_by_threshold(predictions, group_cols)
        .filter((n_positive > 0) & (n_negative > 0))
        .select(
            *group_cols,
            RANGE_COLUMN,
            "score",
            (col("running_neg") / n_negative).alias("fpr"),
            (col("running_pos") / n_positive).alias("tpr"),
            (is_max_score | ~same_as_next).cast("long").alias("kept"),
            _concordant_pairs().alias("won"),
            (n_positive.cast("double") * n_negative).alias("pairs"),
        )
    )
    point = struct(
        col("running_kept").alias("point"),
        col("score").alias("threshold"),
        "fpr",
        "tpr",
    )
    origin = expr(
        "struct(0L AS point, double('inf') AS threshold, 0D AS fpr, 0D AS tpr)"
    )
    points = when(col("running_kept") == 1, array(origin, point)).otherwise(
        array(point)
    )
    return (
        compute_running_totals(steps, group_cols, ("kept", "won"))
        .filter(col("kept") == 1)
        .select(
            *group_cols, inline(points), (col("total_won") / col("pairs")).alias("area")
        )
    )


def trapezoid_area(
    points: DataFrame, x_col: str, y_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the trapezoidal ``area`` under each group's curve; ``y_col`` must be non-decreasing in ``x_col``."""
    y_bounds = points.groupBy(*group_cols, col(x_col).alias("score")).agg(
        F.min(y_col).alias("bottom"),
        F.max(y_col).alias("top"),
        F.max(x_col).alias("at"),
    )
    segments = compute_running_totals(
        with_score_ranges(y_bounds), group_cols, ("top", "at")
    )
    segment_area = (col("at") - col("next_at")) * (col("bottom") + col("next_top")) / 2
    return segments.groupBy(*group_cols).agg(
        coalesce_zero(F.sum(segment_area)).alias("area")
    )


def precision_recall_points(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision and recall using each distinct score as an inclusive threshold."""
    return cumulative_counts_by_threshold(predictions, group_cols).select(
        *group_cols,
        col("score").alias("threshold"),
        _n_predicted_positive().alias("n_flagged"),
        col("running_pos").alias("true_positives"),
        _precision().alias("precision"),
        _recall().alias("recall"),
    )


def find_best_thresholds(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find the threshold that maximizes F1 in each group with positives; ties go to the highest threshold."""
    f1 = 2 * col("running_pos") / (_n_predicted_positive() + col("total_pos"))
    candidate = struct(
        f1.alias("f1"),
        col("score").alias("threshold"),
        _precision().alias("precision"),
        _recall().alias("recall"),
    )
    default_f1 = min_by(f1, when(is_predicted_positive(), col("score")))
    return (
        cumulative_counts_by_threshold(predictions, group_cols)
        .filter(col("total_pos") > 0)
        .groupBy(*group_cols)
        .agg(
            F.max(candidate).alias("best"),
            coalesce_zero(default_f1).alias("default_f1"),
        )
        .select(
            *group_cols,
            "best.threshold",
            "best.precision",
            "best.recall",
            "best.f1",
            "default_f1",
        )
    )


def compute_calibration_curve(
    predictions: DataFrame, group_cols: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute the mean score and observed positive rate in equal-width score bins."""
    score_bin = least(floor(col("score") * n_bins), lit(n_bins - 1)).cast("int")
    return predictions.groupBy(*group_cols, score_bin.alias("bin")).agg(
        count("*").alias("n_rows"),
        avg("score").alias("mean_score"),
        avg("label").alias("positive_rate"),
    )


def unpivot_report_metrics(report: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot a report's metric columns into ``Metric`` and ``Score``, using chart display names."""
    metric_rows = explode_records(
        {"Metric": title, "Score": col(name)} for name, title in REPORT_METRICS.items()
    )
    return report.select(*id_cols, metric_rows)


def log_loss(margin: Column) -> Column:
    """Compute the natural-log loss of predicted log odds against ``label``; stable for large margins."""
    error_margin = when(col("label") == 1, -margin).otherwise(margin)
    return greatest(error_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def _n_predicted_positive() -> Column:
    return col("running_pos") + col("running_neg")


def _precision() -> Column:
    return ratio_or_zero(col("running_pos"), _n_predicted_positive())


def _recall() -> Column:
    return ratio_or_zero(col("running_pos"), col("total_pos"))


def _concordant_pairs() -> Column:
    """Count pairs where a positive outranks a negative at this score; a double, as the count can exceed 2**63."""
    return col("neg") * (col("running_pos") - col("pos") / 2)
