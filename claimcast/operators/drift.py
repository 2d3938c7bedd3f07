"""Measure feature drift from the training distribution with the population stability index (PSI)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    when,
)

from claimcast.functions.columns import coalesce_zero
from claimcast.operators.combine import union_all
from claimcast.operators.features import Features, stack_categories
from claimcast.operators.ordering import with_score_ranges, compute_running_totals
from claimcast.workspace import materialize

_PSI_BINS = 10

# Lower bound on bin proportions, so that an empty bin does not make the PSI infinite.
_MIN_BIN_SHARE = 1e-4


def compute_psi_by_period(
    df: DataFrame, features: Features, period_column: str
) -> DataFrame:
    """Compute ``n_train``, ``n_rows`` and ``psi`` per period and feature. A null period marks training rows.

    Categorical features get one bin per training level and one for all unseen levels. Numeric features
    are binned at their exact training deciles, with a separate bin for nulls. The result is empty if
    there are no training rows.
    """
    level_counts = (
        stack_categories(df, features, period_column)
        .groupBy("feature", "level", period_column)
        .count()
    )
    level_bins = _aggregate_by_bin(level_counts, "level", period_column).withColumn(
        "bin", when(col("trained") > 0, col("level"))
    )

    values = df.unpivot(
        [period_column], list(features.numbers), "feature", "score"
    ).groupBy("feature", "score", period_column)
    values = materialize(_aggregate_by_bin(values.count(), "score", period_column))
    ranked_df = compute_running_totals(
        with_score_ranges(values.dropna(subset="score")), ["feature"], ["trained"]
    )
    # A value exceeds the k-th decile if and only if at least k/10 of the training values are below it.
    n_below = col("total_trained") - col("running_trained")
    n_total = greatest("total_trained", lit(1))
    decile = least(
        call_function("div", _PSI_BINS * n_below, n_total), lit(_PSI_BINS - 1)
    ).cast("string")
    null_bins = values.filter(col("score").isNull()).withColumn(
        "bin", lit(None).cast("string")
    )

    binned_dfs = level_bins, ranked_df.withColumn("bin", decile), null_bins
    exploded_df = union_all(
        binned_df.select("feature", "bin", inline("counts")) for binned_df in binned_dfs
    )
    bin_counts = exploded_df.groupBy("feature", "bin", period_column).agg(
        F.sum("count").alias("count")
    )
    bins = materialize(_aggregate_by_bin(bin_counts, "bin", period_column))

    period_counts = materialize(
        df.groupBy(period_column).agg(count("*").alias("n_rows"))
    )
    n_train = dict(period_counts.collect()).get(None, 0)
    # Compute a baseline PSI as if every bin were empty, then correct it for each period's non-empty bins.
    expected = col("trained") / max(n_train, 1)
    empty_bin_term = _psi_term(expected, lit(0.0))
    baseline_psi = bins.groupBy("feature").agg(F.sum(empty_bin_term).alias("charge"))
    non_empty_bins = bins.select("feature", "trained", inline("counts")).join(
        broadcast(period_counts), period_column
    )
    corrections = non_empty_bins.groupBy(period_column, "feature", "n_rows").agg(
        F.sum(_psi_term(expected, col("count") / col("n_rows")) - empty_bin_term).alias(
            "correction"
        )
    )
    psi = greatest(col("charge") + col("correction"), lit(0.0)).alias("psi")
    report = corrections.join(broadcast(baseline_psi), "feature").filter(
        lit(n_train > 0)
    )
    return report.select(
        period_column,
        "feature",
        lit(n_train).cast("long").alias("n_train"),
        "n_rows",
        psi,
    )


def _aggregate_by_bin(
    counts_df: DataFrame, bin_column: str, period_column: str
) -> DataFrame:
    """Return the training row count and per-period ``counts`` for each feature and ``bin_column`` value."""
    return counts_df.groupBy("feature", bin_column).agg(
        coalesce_zero(F.sum(when(col(period_column).isNull(), col("count")))).alias(
            "trained"
        ),
        collect_list(struct(period_column, "count")).alias("counts"),
    )


def _psi_term(expected: Column, observed: Column) -> Column:
    p, q = (
        greatest(proportion, lit(_MIN_BIN_SHARE)) for proportion in (expected, observed)
    )
    return (q - p) * log(q / p)
