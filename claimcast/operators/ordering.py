"""Row numbers and running totals that avoid moving a whole table or group into one partition.

Both range-partition the data by sort key, process the ranges in parallel, and then add an offset
from the preceding ranges.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    first,
    get,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
)

from claimcast.functions.columns import coalesce_zero
from claimcast.workspace import materialize

RANGE_COLUMN = "score_range"

# Spark config key for the target number of distinct scores per range. Ranges exceed it only once
# there are enough of them to balance the load across all shuffle partitions.
ROWS_PER_RANGE = "spark.claimcast.rowsPerScoreRange"
_DEFAULT_ROWS_PER_RANGE = 50_000
_RANGES_PER_PARTITION = 16
_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 200

# ``monotonically_increasing_id`` stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def assign_row_numbers(
    df: DataFrame, sort_cols: Sequence[str], output_col: str, *sum_exprs: Column
) -> tuple[DataFrame, list[int]]:
    """Assign zero-based row numbers ordered by ``sort_cols``, which must uniquely identify each row.

    Also return the totals of ``sum_exprs``, computed in the same pass as the row counts.
    """
    sorted_df = materialize(
        df.orderBy(*sort_cols).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    position = col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    stats = (
        sorted_df.groupBy(partition_id)
        .agg(count("*"), *[coalesce_zero(F.sum(expr)) for expr in sum_exprs])
        .collect()
    )
    row_counts = dict(row[:2] for row in stats)
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    totals = [sum(row[2 + index] for row in stats) for index in range(len(sum_exprs))]
    return (
        sorted_df.withColumn(
            output_col, get(lit(list(offsets)), partition_id) + position
        ),
        totals,
    )


def with_score_ranges(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add ``RANGE_COLUMN``, which buckets rows evenly by ascending ``score``.

    Boundaries are sampled quantiles, so the ranges stay balanced even when scores are clustered.
    They only control partitioning and do not affect results.
    """
    materialized_df = materialize(df)
    row_count = materialized_df.count()
    conf = df.sparkSession.conf
    rows_per_range = int(conf.get(ROWS_PER_RANGE, str(_DEFAULT_ROWS_PER_RANGE)))
    range_limit = _RANGES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(math.ceil(row_count / rows_per_range), range_limit, _MAX_RANGES)
    boundaries = []
    if n_ranges > 1:
        sample = materialized_df.sample(
            min(1.0, n_ranges * _SAMPLES_PER_RANGE / row_count), seed=0
        )
        probabilities = [index / n_ranges for index in range(1, n_ranges)]
        quantiles = sample.approxQuantile("score", probabilities, 0.2 / n_ranges)
        boundaries = sorted(
            {quantile + 0.0 for quantile in quantiles if math.isfinite(quantile)}
        )
    if not boundaries:
        return materialized_df.withColumn(RANGE_COLUMN, lit(0.0))
    splits = [-math.inf, *boundaries, math.inf]
    return Bucketizer(
        splits=splits, inputCol="score", outputCol=RANGE_COLUMN
    ).transform(materialized_df)


def compute_running_totals(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute running totals of ``value_cols`` within each group, in descending score order.

    ``df`` comes from ``with_score_ranges`` and has one row per group and score. Each value column ``x``
    gets ``running_x`` (including the current row), ``total_x`` (the group total) and ``next_x`` (its value
    at the next lower score, null at the lowest).

    Offsets and other cross-range values are passed in one extra row per group and range, which sorts
    first in its window. This avoids a join, and null group keys need no special handling.
    """
    range_window = Window.partitionBy(*group_cols).orderBy(desc(RANGE_COLUMN))
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = df.groupBy(*group_cols, RANGE_COLUMN).agg(
        *[F.sum(x).alias(x) for x in value_cols],
        *[max_by(x, "score").alias(f"_top_{x}") for x in value_cols],
    )
    offset_rows = subtotals.select(
        *group_cols,
        RANGE_COLUMN,
        *[coalesce_zero(F.sum(x).over(preceding_window)).alias(x) for x in value_cols],
        *[F.sum(x).over(group_window).alias(f"_total_{x}") for x in value_cols],
        *[
            lead(f"_top_{x}").over(range_window).alias(f"_beyond_{x}")
            for x in value_cols
        ],
    )

    row_window = Window.partitionBy(*group_cols, RANGE_COLUMN).orderBy(
        desc_nulls_first("score")
    )
    running_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_exprs = []
    for x in value_cols:
        window_exprs += [
            F.sum(x).over(running_window).alias(f"running_{x}"),
            first(f"_total_{x}").over(running_window).alias(f"total_{x}"),
            coalesce(
                lead(x).over(row_window), first(f"_beyond_{x}").over(running_window)
            ).alias(f"next_{x}"),
        ]
    combined_df = df.unionByName(offset_rows, allowMissingColumns=True)
    return combined_df.select(*df.columns, *window_exprs).filter(
        col("score").isNotNull()
    )
