"""Summaries of cross-validation results, from either the current run or earlier logs.

The input has one row per fit, so its size depends on the number of fits, not the data volume. A mean
score across folds is null unless every fold has a value, so a failed fit cannot inflate a candidate's score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    rank,
    row_number,
    stddev_pop,
    when,
)

from claimcast.functions.columns import explode_records
from claimcast.operators.metrics import evaluate

SEARCH_METRICS = ("roc_auc", "pr_auc", "accuracy", "recall", "f1")
PARAMETERS = ("n_estimators", "max_depth", "gamma", "subsample", "learning_rate")
EVALUATION_SPLITS = ("test", "train")
SCORE_COLUMNS = tuple(
    f"{split}_{metric}" for metric in SEARCH_METRICS for split in EVALUATION_SPLITS
)
TIME_COLUMNS = ("fit_time", "score_time")

# Round means before ranking so that floating-point summation order cannot break a tie.
_DECIMALS = 9


def score_fits(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per fit with ``SCORE_COLUMNS``: each metric on the train and test splits."""
    split_metrics = evaluate(predictions, [*group_cols, "split"])
    return split_metrics.groupBy(*group_cols).agg(
        *[
            F.max(when(col("split") == split, col(metric))).alias(f"{split}_{metric}")
            for metric in SEARCH_METRICS
            for split in EVALUATION_SPLITS
        ]
    )


def summarize_candidates(fits: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate fits to one row per candidate in each search, identified by ``group_cols``.

    ``fits`` has a ``candidate``, its parameters, ``TIME_COLUMNS`` and ``SCORE_COLUMNS``. Each time
    and score gets a ``mean_`` and a ``std_`` column, and each metric a ``rank_test_`` column.
    """
    time_aggs = [
        F.round(agg_func(name), _DECIMALS).alias(f"{prefix}_{name}")
        for name in TIME_COLUMNS
        for prefix, agg_func in (("mean", avg), ("std", stddev_pop))
    ]
    score_aggs = [
        column
        for name in SCORE_COLUMNS
        for column in mean_and_stddev(name, f"mean_{name}", f"std_{name}")
    ]
    candidates = fits.groupBy(*group_cols, "candidate").agg(
        count("*").cast("int").alias("n_fits"),
        *[F.max(name).alias(name) for name in PARAMETERS],
        *time_aggs,
        *score_aggs,
    )
    search_window = Window.partitionBy(*group_cols)
    return candidates.withColumns(
        {
            f"rank_test_{metric}": rank().over(
                search_window.orderBy(desc(f"mean_test_{metric}"))
            )
            for metric in SEARCH_METRICS
        }
    )


def unpivot_candidate_metrics(
    candidates: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the output of ``summarize_candidates`` to one row per candidate and metric."""
    stat_cols = [
        f"{stat}_{split}" for split in EVALUATION_SPLITS for stat in ("mean", "std")
    ]
    time_cols = [f"{stat}_{name}" for name in TIME_COLUMNS for stat in ("mean", "std")]
    metric_rows = explode_records(
        {
            "metric": metric,
            **{name: col(f"{name}_{metric}") for name in (*stat_cols, "rank_test")},
        }
        for metric in SEARCH_METRICS
    )
    return candidates.select("*", metric_rows).select(
        *group_cols,
        "candidate",
        "metric",
        "n_fits",
        *PARAMETERS,
        *stat_cols,
        *time_cols,
        "rank_test",
    )


def select_best_candidates(
    candidates: DataFrame, top_n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` candidates in each search by held-out ROC-AUC, with their ``position``."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("mean_test_roc_auc"), "candidate"
    )
    ranked = candidates.withColumn("position", row_number().over(rank_window))
    return ranked.filter(col("position") <= top_n)


def summarize_parameter_effects(
    candidates: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ROC-AUC and fit time by parameter value, using only fully scored candidates."""
    test_auc = col("mean_test_roc_auc")
    train_auc = col("mean_train_roc_auc")
    param_rows = explode_records(
        {"parameter": name, "value": col(name).cast("double")} for name in PARAMETERS
    )
    return (
        candidates.filter(test_auc.isNotNull() & train_auc.isNotNull())
        .select("*", param_rows)
        .filter(col("value").isNotNull())
        .groupBy(*group_cols, "parameter", "value")
        .agg(
            count("*").cast("int").alias("n_candidates"),
            avg(test_auc).alias("mean_auc"),
            F.max(test_auc).alias("best_auc"),
            avg(train_auc).alias("mean_train_auc"),
            avg("mean_fit_time").alias("mean_fit_time"),
        )
    )


def build_leaderboard(fits: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank models by mean held-out ROC-AUC.

    ``fits`` has a ``model``, ``roc_auc``, ``seconds`` and ``n_rows`` for each fold.
    """
    models = fits.groupBy(*group_cols, "model").agg(
        *mean_and_stddev("roc_auc", "cv_auc_mean", "cv_auc_std"),
        F.sum("seconds").alias("seconds"),
        (F.sum("seconds") / 60).alias("minutes"),
        F.sum("n_rows").alias("n_rows"),
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("cv_auc_mean"), "model")
    return models.withColumn("position", row_number().over(rank_window))


def mean_and_stddev(col_name: str, mean_alias: str, stddev_alias: str) -> list[Column]:
    """Return the mean and population standard deviation across folds; both are null if any fold is null."""
    is_complete = count(col_name) == count("*")
    return [
        when(is_complete, F.round(avg(col_name), _DECIMALS)).alias(mean_alias),
        when(is_complete, F.round(stddev_pop(col_name), _DECIMALS)).alias(stddev_alias),
    ]
