"""Univariate analysis of features against the label, before any model is fitted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    when,
)

from claimcast.functions.columns import coalesce_zero
from claimcast.operators.features import Features, stack_categories, stack_numbers
from claimcast.operators.metrics import evaluate

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def rate_by_level(df: DataFrame, features: Features) -> DataFrame:
    """Compute the row count, positive count and positive rate for each level of each categorical feature."""
    return (
        stack_categories(df, features, "label")
        .groupBy("feature", "level")
        .agg(
            count("*").alias("n_applications"),
            F.sum("label").alias("n_positive"),
            avg("label").alias("positive_rate"),
        )
    )


def auc_by_feature(df: DataFrame, features: Features) -> DataFrame:
    """Compute the exact ROC-AUC of each numeric feature, using its value as the score."""
    scores_df = stack_numbers(df, features, "label").withColumnRenamed("value", "score")
    metrics_df = evaluate(scores_df, ["feature"]).select(
        "feature", "n_positive", "n_negative", "roc_auc"
    )
    return _fill_missing_features(
        features.numbers, metrics_df, ("n_positive", "n_negative")
    )


def quantiles_by_label(
    df: DataFrame, features: Features, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of each numeric feature, grouped by label."""
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregated_df = (
        stack_numbers(df, features, "label")
        .groupBy("label", "feature")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "value"
            ),
        )
        .withColumn("percent", lit(list(percentiles)))
    )
    quantiles = aggregated_df.select(
        "label", "feature", "n_values", inline(arrays_zip("percent", "value"))
    )
    return quantiles.select("label", "feature", "percent", "n_values", "value")


def count_unseen_levels(df: DataFrame, features: Features) -> DataFrame:
    """Count, per category, the levels in ``is_training`` rows, unseen levels and the held-out rows affected."""
    is_training = col("is_training")
    levels = (
        stack_categories(df, features, "is_training")
        .groupBy("feature", "level")
        .agg(
            bool_or(is_training).alias("seen"), count_if(~is_training).alias("held_out")
        )
    )
    is_seen = col("seen")
    n_held_out = col("held_out")
    report = levels.groupBy("feature").agg(
        count_if(is_seen).alias("training_levels"),
        F.sum(n_held_out).alias("held_out_rows"),
        F.sum(when(~is_seen, n_held_out)).alias("unseen_rows"),
        count_if(~is_seen).alias("unseen_levels"),
    )
    return _fill_missing_features(features.categories, report, report.columns[1:])


def _fill_missing_features(
    feature_names: Sequence[str], report: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each feature missing from ``report`` and fill nulls in ``count_columns`` with zero."""
    features_df = report.sparkSession.range(1).select(
        explode(lit(list(feature_names))).alias("feature")
    )
    joined_df = features_df.join(report, "feature", "left")
    return joined_df.withColumns({name: coalesce_zero(name) for name in count_columns})
