"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, so K centroids per half give K * K cells. A query
pops cells from a heap in order of the summed distances of its halves, until they hold enough entries,
and those entries are reranked on their original vectors. Similarity is the inner product, so a half's
distance to a centroid is their negated inner product.

Consecutive cells are packed into equal-sized shards, and a large cell spans several shards. Only
the centroids and cell sizes are broadcast; queries are shuffled to the shards that they probe.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from claimcast.llm.arrays import load_arrays, save_arrays
from claimcast.llm.frames import aggregate_for_skew_join
from claimcast.llm.vectors import (
    to_matrix,
    iter_batches,
    apply_per_tile,
    rank_top_k,
    filter_valid_vectors,
    infer_dimension,
)
from claimcast.session import ship_package
from claimcast.workspace import Scratch, child, materialize

# Limits the broadcast array of cell sizes to 8 MB.
MAX_CENTROIDS = 1024

_ENTRIES_PER_CELL = 8
_SAMPLES_PER_CENTROID = 20
_KMEANS_ITERATIONS = 15
_ROWS_PER_BATCH = 4096
_MATCH_SCHEMA = "query_id long, vec_id long, score double, cell long"


@dataclass(frozen=True)
class Codebooks:
    """Equal-sized sets of centroids for the first and second half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int, seed: int) -> "Codebooks":
        """Run k-means on each half of the sampled vectors."""
        halves = np.split(sample, [sample.shape[1] // 2], axis=1)
        return cls(
            *(
                _k_means(half, n_centroids, np.random.default_rng(seed))
                for half in halves
            )
        )

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        head, tail = np.split(vectors, [self.first.shape[1]], axis=1)
        return _nearest_centroids(head, self.first) * len(
            self.second
        ) + _nearest_centroids(tail, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first, expanding only the frontier of the two sorted centroid lists."""
        head, tail = np.split(query, [self.first.shape[1]])
        size = len(self.first)
        rows, columns = (
            sorted(zip(d.tolist(), range(size)))
            for d in (-self.first @ head, -self.second @ tail)
        )
        heap = [(rows[0][0] + columns[0][0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i][1] * size + columns[j][1]
            if j + 1 < size:
                heapq.heappush(heap, (rows[i][0] + columns[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < size:
                heapq.heappush(heap, (rows[i + 1][0] + columns[0][0], i + 1, 0))


@dataclass(frozen=True)
class Calibration:
    """The number of entries to rerank per query, and the resulting recall measured against brute force."""

    depth: int
    recall: float


class MultiIndex:
    """Codebooks and the ``entries`` assigned to their cells. Create an index with ``build`` or ``load``.

    Embeddings and queries need ``vec_id`` and ``embedding`` columns. In both, a row is skipped if its id is
    null or its vector is null, zero, of the wrong dimension, or contains a null or non-finite component.
    Rows are deduplicated by id. Other columns are ignored.
    """

    def __init__(self, codebooks: Codebooks, entries: DataFrame):
        self.codebooks = codebooks
        self.entries = entries
        self._spark = entries.sparkSession
        ship_package(self._spark)
        counts = entries.groupBy("cell").count().toArrow()
        self._sizes = np.zeros(len(codebooks.first) ** 2, np.int64)
        self._sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()

    @classmethod
    def build(
        cls, embeddings: DataFrame, sample_rows: int = 25_000, seed: int = 0
    ) -> "MultiIndex":
        """Index all valid rows, fitting the centroids on a sample of about ``sample_rows`` rows."""
        dimension = infer_dimension(embeddings)
        ship_package(embeddings.sparkSession)
        with Scratch() as scratch:
            rows = scratch.store(_filter_nonzero_vectors(embeddings, dimension))
            n_rows = rows.count()
            sample = _sample(rows, n_rows, sample_rows, seed)
            n_centroids = min(
                math.isqrt(n_rows // _ENTRIES_PER_CELL),
                len(sample) // _SAMPLES_PER_CENTROID,
            )
            points = (
                to_matrix(sample) if len(sample) else np.zeros((1, max(dimension, 1)))
            )
            codebooks = Codebooks.fit(
                points, max(1, min(n_centroids, MAX_CENTROIDS)), seed
            )

            def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in _split_batches(batches):
                    yield batch.append_column(
                        "cell", pa.array(codebooks.cells(to_matrix(batch)))
                    )

            return cls(
                codebooks,
                materialize(
                    rows.mapInArrow(
                        assign, "vec_id long, vector array<double>, cell long"
                    )
                ),
            )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. An unsaved index is lost when the Spark application ends."""
        self.entries.write.parquet(child(folder, "entries"))
        save_arrays(self._spark, child(folder, "codebooks.npz"), **vars(self.codebooks))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MultiIndex":
        codebooks = Codebooks(**load_arrays(spark, child(folder, "codebooks.npz")))
        return cls(codebooks, spark.read.parquet(child(folder, "entries")))

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        sample_queries: int = 256,
        seed: int = 0,
    ) -> Calibration:
        """Find the minimum depth that reaches ``recall``, using brute force on about ``sample_queries`` queries."""
        valid_queries = _filter_nonzero_vectors(queries, self.codebooks.dimension)
        sample = _sample(valid_queries, valid_queries.count(), sample_queries, seed)
        if not len(sample):
            return Calibration(k + 1, 1.0)

        def brute_force_knn(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                yield pa.record_batch(
                    _select_top_k(
                        to_matrix(sample) @ to_matrix(batch).T, sample, batch, k
                    )
                )

        ground_truth = rank_top_k(
            self.entries.mapInArrow(brute_force_knn, _MATCH_SCHEMA), k
        )
        true_cells = dict(
            ground_truth.groupBy("query_id").agg(collect_list("cell")).collect()
        )
        required_depths = []
        for query_id, query in zip(sample["vec_id"].to_pylist(), to_matrix(sample)):
            remaining_cells, n_scanned = true_cells.get(query_id, []), 0
            for cell in self.codebooks.traverse(query):
                if not remaining_cells:
                    break
                if cell in remaining_cells:
                    required_depths += [n_scanned + 1] * remaining_cells.count(cell)
                    remaining_cells = [
                        other for other in remaining_cells if other != cell
                    ]
                n_scanned += self._sizes[cell]
        required_depths = np.array(required_depths or [0])
        depth = max(k + 1, int(np.quantile(required_depths, recall, method="higher")))
        return Calibration(depth, float(np.mean(required_depths <= depth)))

    def search(
        self,
        queries: DataFrame,
        k: int,
        depth: int,
        tile_shape: tuple[int, int] = (2048, 4096),
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for the ``k`` nearest entries found for each query.

        A query reranks whole cells until it has scanned ``depth`` entries, and never matches its own id.
        Ties go to the smaller id. All entries are returned if there are fewer than ``k``. ``tile_shape``
        (queries, entries) controls task size and does not affect the result.
        """
        tile_queries, shard_rows = tile_shape
        layout = self._spark.sparkContext.broadcast(
            _Layout(self.codebooks, self._sizes, shard_rows)
        )

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query in iter_batches(batch, 1):
                    yield layout.value.probes(query, max(depth, k + 1))

        @arrow_udf("long")
        def get_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(layout.value.shards(cells.to_numpy(), hashes.to_numpy()))

        probe_schema = "vec_id long, vector array<double>, shard long, cells array<int>"
        # Query rows are small but their traversal is expensive, so size-based partitioning gives far too few tasks.
        n_tasks = self._spark.sparkContext.defaultParallelism
        query_df = _filter_nonzero_vectors(
            queries, self.codebooks.dimension
        ).repartition(n_tasks, xxhash64("vec_id"))
        with Scratch() as scratch:
            probes = scratch.store(query_df.mapInArrow(generate_probes, probe_schema))
            # Replicate each shard once per tile of queries that probe it.
            fanout = aggregate_for_skew_join(
                probes, "shard", ceil(count("*") / tile_queries).alias("copies")
            )
            n_replicas = col("copies")
            tile = xxhash64("shard", "copy")
            salted_probes = probes.join(fanout, "shard").withColumn(
                "copy", pmod(xxhash64("vec_id"), n_replicas)
            )
            sharded = self.entries.withColumn(
                "shard", get_shard("cell", xxhash64("vec_id"))
            ).join(fanout, "shard")
            replicated_entries = sharded.withColumn(
                "copy", explode(sequence(lit(0), n_replicas - 1))
            )
            matches = apply_per_tile(
                salted_probes.select("vec_id", "vector", "cells", tile.alias("tile")),
                replicated_entries.select(
                    "vec_id", "vector", "cell", tile.alias("tile")
                ),
                partial(_rerank, k=k),
                _MATCH_SCHEMA,
            )
            return materialize(rank_top_k(matches.drop("cell"), k))


class _Layout:
    """Maps cells to shards by ordering entries by cell and splitting them into fixed-size ranges."""

    def __init__(self, codebooks: Codebooks, sizes: np.ndarray, shard_rows: int):
        self._codebooks = codebooks
        self._sizes = sizes
        self._shard_rows = shard_rows
        self._starts = np.cumsum(sizes) - sizes

    def shards(self, cells: np.ndarray, offsets: np.ndarray | int) -> np.ndarray:
        """Return the shard of the entry at ``offsets`` within each cell, modulo the cell size."""
        return (self._starts[cells] + offsets % self._sizes[cells]) // self._shard_rows

    def probes(self, query: pa.RecordBatch, depth: int) -> pa.RecordBatch:
        """Return one copy of the query row per probed ``shard``, with the ``cells`` to rerank in that shard."""
        visited = []
        for cell in self._codebooks.traverse(to_matrix(query)[0]):
            if size := self._sizes.item(cell):
                visited.append(cell)
                if (depth := depth - size) <= 0:
                    break
        cells = np.sort(np.array(visited, np.int32))
        last_shards = self.shards(cells, -1)
        spans = last_shards - self.shards(cells, 0) + 1
        shard_per_visit = np.repeat(
            last_shards + 1 - np.cumsum(spans), spans
        ) + np.arange(spans.sum())
        shards, offsets = np.unique(shard_per_visit, return_index=True)
        lists = pa.ListArray.from_arrays(
            np.append(offsets, spans.sum()), np.repeat(cells, spans)
        )
        return (
            query.take(np.zeros_like(shards))
            .append_column("shard", pa.array(shards))
            .append_column("cells", lists)
        )


def _filter_nonzero_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    return filter_valid_vectors(embeddings, dimension).filter(
        exists("vector", lambda x: x != 0)
    )


def _sample(df: DataFrame, n_rows: int, sample_size: int, seed: int) -> pa.Table:
    is_sampled = pmod(xxhash64("vec_id", lit(seed)), lit(max(n_rows, 1))) < sample_size
    return df.filter(is_sampled).toArrow().sort_by("vec_id")


def _rerank(queries: pa.Table, entries: pa.Table, k: int) -> dict:
    """Score each cell's entries against only the queries that probe it, and return the top ``k`` per query."""
    entries = entries.sort_by("cell")
    left = to_matrix(queries)
    right = to_matrix(entries)
    cells, starts, sizes = np.unique(
        entries["cell"].to_numpy(), return_index=True, return_counts=True
    )
    probed_cells, query_rows = (
        func(queries["cells"]).to_numpy()
        for func in (pc.list_flatten, pc.list_parent_indices)
    )
    order = np.argsort(probed_cells)
    lows, highs = (
        np.searchsorted(probed_cells, cells, side, sorter=order)
        for side in ("left", "right")
    )
    scores = np.full((len(left), len(right)), -np.inf)
    for start, stop, low, high in zip(starts, starts + sizes, lows, highs):
        query_idx = query_rows[order[low:high]]
        scores[query_idx, start:stop] = left[query_idx] @ right[start:stop].T
    return _select_top_k(scores, queries, entries, k)


def _select_top_k(
    scores: np.ndarray, queries: pa.Table, entries: pa.Table | pa.RecordBatch, k: int
) -> dict:
    """Return the ``k`` highest-scoring entries for each query.

    Rounding in a matrix product depends on row position, which would break ties nondeterministically.
    ``scores`` is therefore only used to select candidates, which are rescored by summing in component order.
    """
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    left = to_matrix(queries)
    right = to_matrix(entries)
    scores[query_ids[:, None] == entry_ids] = -np.inf
    kth = -min(k, len(entry_ids))
    tolerance = (
        1e-12 * np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max()
    )
    threshold = np.partition(scores, kth, axis=1)[:, kth] - tolerance
    query_idx, entry_idx = np.nonzero(
        (scores >= threshold[:, None]) & (scores > -np.inf)
    )
    stable_scores = sum(a[query_idx] * b[entry_idx] for a, b in zip(left.T, right.T))
    order = np.lexsort((entry_ids[entry_idx], -stable_scores, query_idx))
    top = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    matches = {
        "query_id": query_ids[query_idx[top]],
        "vec_id": entry_ids[entry_idx[top]],
        "score": stable_scores[top],
    }
    return matches | {"cell": entries["cell"].to_numpy()[entry_idx[top]]}


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        sub_batch
        for batch in batches
        for sub_batch in iter_batches(batch, _ROWS_PER_BATCH)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), k, replace=False)]
    batches = np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH))
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_nearest_centroids(batch, centroids) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        # Reinitialise empty clusters, which duplicate vectors can cause, at random points.
        centroids = np.where(
            counts > 0,
            sums / np.maximum(counts, 1),
            points[rng.integers(len(points), size=k)],
        )
    return centroids
