"""Jobs that evaluate logged predictions.

A prediction is valid if it has a 0/1 label and a score in [0, 1], and is classified as positive
above 0.5. Some jobs cover every fit and split; the others cover each run's final model on its test set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from claimcast.operators import metrics, sketches
from claimcast.plans import inputs
from claimcast.sources import sinks

_FIT_KEYS = ("fit_id",)
_FIT_SPLIT_KEYS = ("fit_id", "split")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every fit's predictions by true and predicted class."""
    return metrics.confusion_cells(
        inputs.load_predictions(spark, data_dir), _FIT_SPLIT_KEYS
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of every fit."""
    return _compute_ratio_metric("accuracy", spark, data_dir)


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision of every fit."""
    return _compute_ratio_metric("precision", spark, data_dir)


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall of every fit."""
    return _compute_ratio_metric("recall", spark, data_dir)


def f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F1 score of every fit."""
    return _compute_ratio_metric("f1", spark, data_dir)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of every fit."""
    metrics_df = metrics.evaluate(
        inputs.load_predictions(spark, data_dir), _FIT_SPLIT_KEYS
    )
    return metrics_df.select(*_FIT_SPLIT_KEYS, "n_positive", "n_negative", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC-AUC of every fit to within 0.005, in one scan."""
    return sketches.estimate_roc_auc(
        inputs.load_predictions(spark, data_dir), _FIT_SPLIT_KEYS
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision of every fit."""
    metrics_df = metrics.evaluate(
        inputs.load_predictions(spark, data_dir), _FIT_SPLIT_KEYS
    )
    return metrics_df.select(*_FIT_SPLIT_KEYS, "n_rows", "n_positive", "pr_auc")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of every fit, with the area under it."""
    return metrics.roc_points(inputs.load_predictions(spark, data_dir), _FIT_SPLIT_KEYS)


def curve_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate every fit's ROC curve with the trapezoidal rule to cross-check its ROC-AUC."""
    return metrics.trapezoid_area(
        roc_curve(spark, data_dir), "fpr", "tpr", _FIT_SPLIT_KEYS
    )


def score_calibration(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compare held-out scores with the observed positive rate, per run, stage and model."""
    predictions_df = inputs.load_held_out_predictions(spark, data_dir).join(
        inputs.load_fits(spark, data_dir), "fit_id"
    )
    return metrics.compute_calibration_curve(
        predictions_df, ("run_id", "stage", "model"), n_bins
    )


def evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each final model's accuracy, ROC-AUC, precision, recall and F1 as a JSON object."""
    report_df = _compute_final_metrics(spark, data_dir).select(
        "fit_id", "run_id", "model", "n_rows", *metrics.REPORT_METRICS
    )
    return sinks.write_json(report_df, output_dir, "evaluation_report")


def write_metrics_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only the five test metrics of the latest final model as a single JSON object."""
    latest_df = (
        _compute_final_metrics(spark, data_dir)
        .orderBy(desc("run_id"), desc("fit_id"))
        .limit(1)
    )
    return sinks.write_json(
        latest_df.select(*metrics.REPORT_METRICS), output_dir, "latest_metrics"
    )


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each final model's test metrics to long format for a radar chart."""
    report_df = _compute_final_metrics(spark, data_dir).withColumnRenamed(
        "model", "Model"
    )
    return metrics.unpivot_report_metrics(report_df, ["fit_id", "Model"])


def metrics_by_art_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each final model per art unit."""
    group_cols = ("fit_id", "art_unit")
    metrics_df = metrics.evaluate(_read_final_predictions(spark, data_dir), group_cols)
    return metrics_df.select(
        *group_cols, "n_rows", "n_positive", *metrics.REPORT_METRICS
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each final model's precision and recall at every threshold."""
    return metrics.precision_recall_points(
        _read_final_predictions(spark, data_dir), _FIT_KEYS
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each final model's F1, and report its F1 at the default 0.5."""
    return metrics.find_best_thresholds(
        _read_final_predictions(spark, data_dir), _FIT_KEYS
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each final model's ROC curve with 101 points for plotting."""
    return sketches.estimate_roc_points(
        _read_final_predictions(spark, data_dir), _FIT_KEYS
    )


def _compute_ratio_metric(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    counts_df = metrics.confusion_counts(
        inputs.load_predictions(spark, data_dir), _FIT_SPLIT_KEYS
    )
    return metrics.with_classification_metrics(counts_df).select(*_FIT_SPLIT_KEYS, name)


def _read_final_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_held_out_predictions(spark, data_dir, "final")


def _compute_final_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics_df = metrics.evaluate(_read_final_predictions(spark, data_dir), _FIT_KEYS)
    return metrics_df.join(inputs.load_fits(spark, data_dir, "final"), "fit_id")
