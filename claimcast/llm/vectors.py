"""Shared helpers for the two vector searches: input validation, per-tile execution and top-k ranking."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    forall,
    lit,
    row_number,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimcast.session import ship_package

_QUERIES_PER_BATCH = 256


def infer_dimension(embeddings: DataFrame) -> int:
    """Return the most common length among non-empty vectors, or 0 if there are none."""
    length_counts_df = (
        embeddings.groupBy(array_size("embedding").alias("length"))
        .count()
        .where(col("length") > 0)
    )
    return (
        length_counts_df.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0
    )


def filter_valid_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Return ``(vec_id, vector)`` in double precision for rows with an id and ``dimension`` finite components.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_df = embeddings.where(
        col("vec_id").isNotNull() & (size(vector) == max(dimension, 1)) & is_finite
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column to a NumPy matrix. Requires at least one row."""
    return (
        pa.chunked_array(rows["vector"])
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(rows.num_rows, -1)
    )


def apply_per_tile(
    queries: DataFrame,
    candidates: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], dict],
    schema_ddl: str,
) -> DataFrame:
    """Cogroup queries and candidates by ``tile`` and apply ``kernel``, which returns the columns in ``schema_ddl``.

    The kernel receives the queries in batches and the candidates sorted by id.
    """
    ship_package(candidates.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def run_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        sorted_candidates = tile_candidates.sort_by("vec_id")
        batches = (
            iter_batches(tile_queries, _QUERIES_PER_BATCH)
            if len(sorted_candidates)
            else ()
        )
        return pa.concat_tables(
            [
                schema.empty_table(),
                *(
                    pa.table(kernel(batch, sorted_candidates), schema)
                    for batch in batches
                ),
            ]
        )

    return (
        queries.groupBy("tile")
        .cogroup(candidates.groupBy("tile"))
        .applyInArrow(run_tile, schema_ddl)
    )


def iter_batches(table: pa.Table, batch_size: int) -> Iterator[pa.Table]:
    """Iterate over consecutive slices of at most ``batch_size`` rows."""
    return (
        table.slice(start, batch_size) for start in range(0, len(table), batch_size)
    )


def rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches by score, ranked from 1, breaking ties by ascending id."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), *matches.columns[1:]).where(
        col("rank") <= k
    )
