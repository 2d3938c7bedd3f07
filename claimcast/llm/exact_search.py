"""Exact top-k inner product search over quantised vectors, using distributed histogram selection.

Each tile scores a block of queries against a block of rows, and the score matrix is never shuffled. Each
pass sums one histogram per query over all tiles and finds the bin containing the query's k-th score; the
next pass subdivides that bin by the next bits of the scores. Once each bin is a single value, a final pass
emits the scores above the cutoff and enough ties to reach k. Each tile therefore emits at most k rows per
query, even if a third of all rows are tied.
"""

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from claimcast.llm.vectors import (
    to_matrix,
    apply_per_tile,
    rank_top_k,
    filter_valid_vectors,
    infer_dimension,
)
from claimcast.workspace import Scratch, materialize

# Integers below these limits are exact in a double and a long respectively, with a margin for norm rounding error.
_SAFE_IN_DOUBLE, _SAFE_IN_LONG = 2.0**52, 2.0**62
_LONG = np.iinfo(np.int64)


def exact_top_k(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    bins: int = 512,
    tile_shape: tuple[int, int] = (2048, 4096),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` matches, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is quantised
    to ``floor(scale * x)`` and the score is the integer inner product, with ties broken by the smaller id.
    Scores are clamped to the range of a long. A query with fewer than ``k`` candidates returns them all.
    Rows with a null id are dropped, as are vectors that are null, contain a null or non-finite component
    or do not match the inferred dimension. Rows are deduplicated by id. ``bins`` and ``tile_shape``
    (queries, rows) do not affect the result.
    """
    if k < 1 or bins < 2 or bins.bit_count() > 1:
        raise ValueError("k must be at least 1, and bins a power of two from 2.")
    dimension = infer_dimension(embeddings)
    with Scratch() as scratch:
        rows, query_state = (
            scratch.store(_quantise_vectors(df, dimension, scale))
            for df in (embeddings, queries)
        )
        sizes, max_norms = zip(
            *(df.agg(count("*"), F.max(_norm())).first() for df in (query_state, rows))
        )
        grid_shape = [
            max(1, math.ceil(size / block_size))
            for size, block_size in zip(sizes, tile_shape)
        ]
        # By Cauchy-Schwarz, the product of the norms bounds the magnitude of every score.
        score_bound = min(
            math.ceil(math.prod(norm or 0 for norm in max_norms) * 1.001), _LONG.max
        )

        query_state, first_bin = query_state.withColumn(
            "wanted", lit(k).cast("long")
        ), lit(-bins // 2).cast("long")
        for shift in reversed(
            range(0, score_bound.bit_length() + 1, bins.bit_length() - 1)
        ):
            tiles = _assign_tiles(
                query_state.withColumn("first_bin", first_bin), rows, *grid_shape
            )
            counts = apply_per_tile(
                *tiles,
                partial(_compute_score_histograms, bins=bins, shift=shift),
                "vec_id long, bin long, n long"
            )
            query_state, first_bin = (
                scratch.store(_refine_cutoff_bins(query_state, counts)),
                col("bin") * bins,
            )
        top_matches = apply_per_tile(
            *_assign_tiles(query_state, rows, *grid_shape),
            _select_top_matches,
            "query_id long, vec_id long, score long"
        )
        return materialize(rank_top_k(top_matches, k))


def _quantise_vectors(embeddings: DataFrame, dimension: int, scale: int) -> DataFrame:
    """Scale and floor valid vectors. Components remain doubles, which represent the floor of any double exactly."""
    max_double = lit(sys.float_info.max)

    def safe_floor(x: Column) -> Column:
        return when(F.abs(x) < _SAFE_IN_DOUBLE, floor(x)).otherwise(
            greatest(-max_double, least(x, max_double))
        )

    return filter_valid_vectors(embeddings, dimension).withColumn(
        "vector", transform("vector", lambda x: safe_floor(x * scale))
    )


def _norm() -> Column:
    """Return the L2 norm of ``vector``, capped at the maximum long value."""
    return least(
        sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)),
        lit(float(_LONG.max)),
    )


def _assign_tiles(
    queries: DataFrame, rows: DataFrame, n_query_blocks: int, n_row_blocks: int
) -> list[DataFrame]:
    """Replicate both inputs across tiles so that every query block is paired with every row block."""
    last_tile = n_query_blocks * n_row_blocks - 1
    query_block, row_block = (
        pmod(xxhash64("vec_id"), lit(n)) for n in (n_query_blocks, n_row_blocks)
    )
    query_tiles = sequence(
        query_block * n_row_blocks, (query_block + 1) * n_row_blocks - 1
    )
    row_tiles = sequence(row_block, lit(last_tile), lit(n_row_blocks))
    return [
        queries.withColumn("tile", explode(query_tiles)),
        rows.withColumn("tile", explode(row_tiles)),
    ]


def _scores(queries: pa.Table, rows: pa.Table) -> np.ndarray:
    """Compute all pairwise inner products, using the fastest numeric type that keeps each one exact."""
    left, right = to_matrix(queries), to_matrix(rows)
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    if left_norms.max() * right_norms.max() < _SAFE_IN_DOUBLE:
        return (left @ right.T).astype(np.int64)
    scores = np.inner(
        *(
            matrix.clip(-_SAFE_IN_LONG, _SAFE_IN_LONG).astype(np.int64)
            for matrix in (left, right)
        )
    )
    for query_idx, row_idx in np.argwhere(
        np.outer(left_norms, right_norms) >= _SAFE_IN_LONG
    ):
        exact_score = sum(
            int(a) * int(b) for a, b in zip(left[query_idx], right[row_idx])
        )
        scores[query_idx, row_idx] = max(_LONG.min, min(exact_score, _LONG.max))
    return scores


def _is_candidate(queries: pa.Table, rows: pa.Table) -> np.ndarray:
    return queries["vec_id"].to_numpy()[:, None] != rows["vec_id"].to_numpy()


def _compute_score_histograms(
    queries: pa.Table, rows: pa.Table, bins: int, shift: int
) -> dict:
    """Count scores per query and ``bin`` (``score >> shift``), starting at each query's ``first_bin``."""
    first_bin, remaining_k = (
        queries[name].to_numpy() for name in ("first_bin", "wanted")
    )
    bin_offsets = (_scores(queries, rows) >> shift) - first_bin[:, None]
    valid_mask = (
        (bin_offsets >= 0) & (bin_offsets < bins) & _is_candidate(queries, rows)
    )
    bin_offsets += bins * np.arange(len(queries))[:, None]
    counts = np.bincount(
        bin_offsets[valid_mask], minlength=bins * len(queries)
    ).reshape(-1, bins)
    # A bin cannot contain the k-th score if this tile alone has enough scores above it.
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (n_above < remaining_k[:, None]))
    return {
        "vec_id": queries["vec_id"].take(query_idx),
        "bin": first_bin[query_idx] + bin_idx,
        "n": counts[query_idx, bin_idx],
    }


def _refine_cutoff_bins(queries: DataFrame, counts: DataFrame) -> DataFrame:
    """Find the ``bin`` containing each query's cutoff score, and subtract the count above it from ``wanted``."""
    bin_totals = counts.groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
    n_above = F.sum("n").over(Window.partitionBy("vec_id").orderBy(desc("bin"))) - col(
        "n"
    )
    histograms = (
        bin_totals.withColumn("above", n_above)
        .groupBy("vec_id")
        .agg(collect_list(struct("bin", "above")).alias("histogram"))
    )
    cutoff = array_min(
        F.filter("histogram", lambda entry: entry["above"] < col("wanted"))
    )
    remaining_k = (col("wanted") - cutoff["above"]).alias("wanted")
    return queries.join(histograms, "vec_id").select(
        "vec_id", "vector", cutoff["bin"].alias("bin"), remaining_k
    )


def _select_top_matches(queries: pa.Table, rows: pa.Table) -> dict:
    cutoff_score, remaining_k = (
        queries[name].to_numpy()[:, None] for name in ("bin", "wanted")
    )
    scores = _scores(queries, rows)
    is_candidate = _is_candidate(queries, rows)
    is_above_cutoff = is_candidate & (scores > cutoff_score)
    is_tie = is_candidate & (scores == cutoff_score)
    query_idx, row_idx = np.nonzero(
        is_above_cutoff | (is_tie & (is_tie.cumsum(axis=1) <= remaining_k))
    )
    return {
        "query_id": queries["vec_id"].take(query_idx),
        "vec_id": rows["vec_id"].take(row_idx),
        "score": scores[query_idx, row_idx],
    }
