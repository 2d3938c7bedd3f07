"""Seeded stratified splits, subsamples and folds of exact size.

Within each label, rows are assigned to splits in the order of a seeded hash of their key. The rows
are never sorted or shuffled: a few counting passes find the hash thresholds between splits, and
the result is a plain column expression. It depends only on the seed and the set of rows, not on
their order or partitioning.

The input must have a 0/1 ``label`` and one row per key. It is scanned several times, so pass a
materialized table.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

_HASH_BITS = 64
_BITS_PER_PASS = 10

# Maps the negative and positive counts to each label's cumulative row counts at the split
# boundaries.
QuotaFunction = Callable[[int, int], tuple[Sequence[int], Sequence[int]]]


def split_side(
    rows: DataFrame, test_share: float = 0.2, seed: int = 42, key: str = "app_id"
) -> Column:
    """Assign 'test' to ``test_share`` of the rows (rounded up) and 'train' to the rest."""
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1.")

    def compute_quotas(n_negative: int, n_positive: int):
        size = math.ceil(Fraction(str(test_share)) * (n_negative + n_positive))
        return _allocate_stratified_quotas(size, n_negative, n_positive)

    split_index = _assign_splits(
        rows, _sampling_hash(key, seed, "split"), compute_quotas
    )
    return when(split_index == 0, "test").otherwise("train")


def in_subsample(
    rows: DataFrame, size: int | None, seed: int = 42, key: str = "app_id"
) -> Column:
    """Flag exactly ``size`` rows, or all rows if ``size`` is None or exceeds the row count."""
    if size is None:
        return lit(True)
    if size < 0:
        raise ValueError("size must not be negative.")

    def compute_quotas(n_negative: int, n_positive: int):
        return _allocate_stratified_quotas(
            min(size, n_negative + n_positive), n_negative, n_positive
        )

    return (
        _assign_splits(rows, _sampling_hash(key, seed, "subsample"), compute_quotas)
        == 0
    )


def fold_number(
    rows: DataFrame, n_folds: int = 5, seed: int = 42, key: str = "app_id"
) -> Column:
    """Assign folds 0 to ``n_folds - 1``; fold sizes differ by at most one, overall and per label."""
    if n_folds < 2:
        raise ValueError("n_folds must be at least 2.")

    def compute_fold_boundaries(count: int) -> list[int]:
        return list(
            accumulate(len(range(fold, count, n_folds)) for fold in range(n_folds - 1))
        )

    def compute_quotas(n_negative: int, n_positive: int):
        negative_bounds = compute_fold_boundaries(n_negative)
        total_bounds = compute_fold_boundaries(n_negative + n_positive)
        return negative_bounds, [
            total - negatives for total, negatives in zip(total_bounds, negative_bounds)
        ]

    return _assign_splits(rows, _sampling_hash(key, seed, "fold"), compute_quotas)


def summarize_class_balance(rows: DataFrame, **extra_subsets: Column) -> DataFrame:
    """Compute the size and positive rate of train, test and any extra named subsets in one scan."""
    subsets = {
        split: col("split") == split for split in ("train", "test")
    } | extra_subsets
    count_exprs = [
        struct(
            lit(name).alias("split"),
            count_if(condition).alias("n_rows"),
            count_if(condition & (col("label") == 1)).alias("n_positive"),
        )
        for name, condition in subsets.items()
    ]
    counts_df = rows.agg(array(*count_exprs).alias("sets")).select(inline("sets"))
    return counts_df.withColumn("positive_rate", try_divide("n_positive", "n_rows"))


def compute_class_weight(rows: DataFrame) -> DataFrame:
    """Return one row with the class counts and the positive-class ``weight`` (negatives / positives)."""
    n_negative = count_if(col("label") == 0)
    n_positive = count_if(col("label") == 1)
    return rows.agg(
        n_negative.alias("n_negative"),
        n_positive.alias("n_positive"),
        when(n_negative > 0, try_divide(n_negative, n_positive)).alias("weight"),
    )


def _sampling_hash(key: str, seed: int, salt: str) -> Column:
    """Return a seeded hash of ``key``. Bigint keys never collide, as it is a bijection on 64 bits."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def _allocate_stratified_quotas(
    size: int, n_negative: int, n_positive: int
) -> tuple[list[int], list[int]]:
    """Allocate ``size`` proportionally across the labels, rounding the positive quota half down."""
    positive_quota = math.ceil(
        Fraction(size * n_positive, max(n_negative + n_positive, 1)) - Fraction(1, 2)
    )
    return [size - positive_quota], [positive_quota]


def _assign_splits(
    rows: DataFrame, row_hash: Column, quota_fn: QuotaFunction
) -> Column:
    """Return an expression for each row's zero-based split index."""
    hashes_df = rows.select("label", row_hash.alias("ticket"))
    shift = _HASH_BITS - _BITS_PER_PASS
    counts = _count_prefixes(hashes_df, shift)
    boundaries = quota_fn(*(sum(counts[label].values()) for label in (0, 1)))
    ranks = {
        (label, rank) for label in (0, 1) for rank in boundaries[label] if rank > 0
    }
    thresholds = _find_hash_thresholds(hashes_df, ranks, counts, shift)

    def build_split_index(label: int) -> Column:
        boundary_flags = [
            row_hash > thresholds[label, rank] if rank else lit(True)
            for rank in boundaries[label]
        ]
        return sum(flag.cast("int") for flag in boundary_flags)

    return when(col("label") == 1, build_split_index(1)).otherwise(build_split_index(0))


def _find_hash_thresholds(
    hashes_df: DataFrame,
    ranks: set[tuple[int, int]],
    counts: dict[int, dict[int, int]],
    shift: int,
) -> dict[tuple[int, int], int]:
    """For each (label, rank), find a threshold with exactly ``rank`` of that label's hashes at or below it.

    Uses radix selection: each pass extends the prefix containing a boundary by ``_BITS_PER_PASS``
    bits, so it collects at most 1,024 counts per boundary regardless of table size.
    """
    thresholds = {}
    pending = {(label, rank): (rank, counts[label]) for label, rank in ranks}
    while pending:
        to_refine = {}
        for target, (rank, prefix_counts) in pending.items():
            prefixes = sorted(prefix_counts)
            cumulative_counts = list(
                accumulate(prefix_counts[prefix] for prefix in prefixes)
            )
            idx = bisect_left(cumulative_counts, rank)
            if cumulative_counts[idx] == rank or shift == 0:
                thresholds[target] = ((prefixes[idx] + 1) << shift) - 1
            else:
                to_refine[target] = (
                    rank - cumulative_counts[idx] + prefix_counts[prefixes[idx]],
                    prefixes[idx],
                )
        if not to_refine:
            break
        prefix_filter = shiftright("ticket", shift).isin(
            [prefix for _, prefix in to_refine.values()]
        )
        step = min(_BITS_PER_PASS, shift)
        shift -= step
        counts = _count_prefixes(hashes_df.filter(prefix_filter), shift)
        pending = {
            target: (
                rank,
                {p: n for p, n in counts[target[0]].items() if p >> step == parent},
            )
            for target, (rank, parent) in to_refine.items()
        }
    return thresholds


def _count_prefixes(hashes_df: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    counts = defaultdict(dict)
    counts_df = hashes_df.groupBy("label", shiftright("ticket", shift)).count()
    for label, prefix, count in counts_df.collect():
        counts[label][prefix] = count
    return counts
