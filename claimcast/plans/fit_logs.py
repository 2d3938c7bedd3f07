"""Jobs that summarise model comparisons and hyperparameter searches from the logs of previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    sort_array,
    struct,
)

from claimcast.functions.columns import coalesce_zero, explode_pairs
from claimcast.operators import leaderboards
from claimcast.operators.leaderboards import PARAMETERS, SEARCH_METRICS
from claimcast.operators.metrics import auc_differences, evaluate
from claimcast.plans import inputs
from claimcast.sources import sinks
from claimcast.workspace import materialize

_RUN_KEYS = ("run_id",)


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five metrics for every search fit on its training and held-out splits."""
    metrics_df = evaluate(
        inputs.load_predictions(spark, data_dir, "search"), ("fit_id", "split")
    )
    return metrics_df.join(
        inputs.load_fits(spark, data_dir, "search"), "fit_id"
    ).unpivot(
        ["fit_id", "run_id", "candidate", "fold", "split"],
        list(SEARCH_METRICS),
        "metric",
        "value",
    )


def search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's parameters and timings, and each metric's mean, standard deviation and rank."""
    return leaderboards.unpivot_candidate_metrics(
        inputs.load_candidates(spark, data_dir), _RUN_KEYS
    )


def top_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, keep: int = 50
) -> DataFrame:
    """Write the top ``keep`` candidates of each search as CSV, ordered by rank."""
    top_df = leaderboards.select_best_candidates(
        inputs.load_candidates(spark, data_dir), keep, _RUN_KEYS
    ).select(
        "run_id",
        "position",
        "candidate",
        *PARAMETERS,
        *[f"mean_test_{metric}" for metric in SEARCH_METRICS],
        "mean_fit_time",
    )
    return sinks.write_csv(
        top_df.orderBy("run_id", "position"), output_dir, "top_candidates"
    )


def write_results_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full search results as CSV, one wide row per candidate, ordered by run and ROC-AUC rank."""
    sorted_df = inputs.load_candidates(spark, data_dir).orderBy(
        "run_id", "rank_test_roc_auc", "candidate"
    )
    return sinks.write_csv(sorted_df, output_dir, "search_results")


def parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise held-out ROC-AUC, overfitting and fit time for each hyperparameter value."""
    return leaderboards.summarize_parameter_effects(
        inputs.load_candidates(spark, data_dir), _RUN_KEYS
    )


def rank_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's leaderboard of baseline models as CSV, ordered by rank."""
    metrics_df = evaluate(
        inputs.load_held_out_predictions(spark, data_dir, "baseline"), ["fit_id"]
    )
    fits_df = inputs.load_fits(spark, data_dir, "baseline").join(
        metrics_df, "fit_id", "left"
    )
    fit_stats_df = fits_df.withColumns(
        {
            "seconds": coalesce_zero("fit_time") + coalesce_zero("score_time"),
            "n_rows": coalesce_zero("n_rows"),
        }
    )
    leaderboard_df = leaderboards.build_leaderboard(fit_stats_df, _RUN_KEYS).orderBy(
        "run_id", "position"
    )
    return sinks.write_csv(leaderboard_df, output_dir, "leaderboard")


def baseline_auc_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise ROC-AUC differences between each run's baseline models on shared held-out examples.

    Predictions are deduplicated per example and model using the maximum label and score. A model pair uses
    only examples whose labels match. A difference below twice ``std_error`` may be due to chance.
    """
    fits_df = inputs.load_fits(spark, data_dir, "baseline").select(
        "fit_id", "run_id", "model"
    )
    grouped_predictions = (
        inputs.load_held_out_predictions(spark, data_dir)
        .join(fits_df, "fit_id")
        .groupBy("run_id", "example_id", "model")
    )
    deduped_df = grouped_predictions.agg(
        struct(
            "model", F.max("label").alias("label"), F.max("score").alias("score")
        ).alias("seen")
    )
    examples_df = materialize(
        deduped_df.groupBy("run_id", "example_id").agg(
            sort_array(collect_list("seen")).alias("seen")
        )
    )

    models_by_run = examples_df.select(
        "run_id", explode("seen.model").alias("model")
    ).groupBy("run_id")
    pair_keys = ["run_id", "model_a", "model_b"]
    model_pairs_df = (
        models_by_run.agg(sort_array(collect_set("model")).alias("all"))
        .select("run_id", explode_pairs("all"))
        .toDF(*pair_keys)
    )
    matched_df = examples_df.select("run_id", explode_pairs("seen")).filter(
        col("a.label") == col("b.label")
    )
    paired_scores_df = matched_df.select(
        "run_id", "a.model", "b.model", "a.label", "a.score", "b.score"
    )
    auc_diffs_df = auc_differences(
        paired_scores_df.toDF(*pair_keys, "label", "score_a", "score_b"), pair_keys
    )
    return model_pairs_df.join(auc_diffs_df, pair_keys, "left").fillna(
        0, ["n_positive", "n_negative"]
    )
