"""Sparse gradient boosting for large datasets, using one Spark aggregation of non-zero entries per tree level.

``GBTClassifier`` stores and scans every zero. This implementation has the same loss, split criterion, leaf values
and Spark ML model class, but derives zero-bin statistics by subtraction. Rows stay in their partitions; only
per-node histograms of non-empty bins are transferred. Fits on the same data can share the aggregations.
"""

import gc
import itertools
import json
import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when, xxhash64

from claimcast import workspace
from claimcast.models import splits
from claimcast.models.binning import Bins, Bundles, stored_entries
from claimcast.models.splits import Level, Rules
from claimcast.session import ship_package

_BATCHES_PER_BLOCK = 6
_TREES_PER_CHECKPOINT = 20
_MOST_SUMS_PER_PASS = 1_000_000
_MOST_TASKS_PER_MERGE = 32

# Up to this many possible keys per input value, a dense accumulator is faster than sort-based aggregation.
_MOST_SUMS_PER_ADDEND = 8

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>,
    rawCount long, gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""

# A (keys, sums) pair, with one column of sums per key.
_KeyedSums = tuple[np.ndarray, np.ndarray]


class _Block(NamedTuple):
    """A block of rows from one partition, training rows first, with each fit's current margins (half the log odds).

    Training rows have a random sampling ``key`` if any fit uses subsampling.
    """

    rows: Bundles
    n_train: int
    key: np.ndarray
    label: np.ndarray
    margins: list[np.ndarray]


def fit(
    settings: GBTClassifier, train_df: DataFrame, positive_weight: float, n_tasks: int
) -> GBTClassificationModel:
    """Fit the model configured by ``settings`` on materialised rows with ``app_id``, ``label`` and a feature vector.

    Ties between splits go to the first candidate. Whether a row is sampled depends only on that row and the seed.
    """
    blocks, bins, rules = _prepare_blocks(
        [(settings, positive_weight)], train_df, lit(False), n_tasks
    )
    trees = [
        nodes
        for nodes, _ in _run_boosting_rounds(train_df.sparkSession, blocks, bins, rules)
    ]
    return _to_spark_model(train_df.sparkSession, settings, bins, rules[0], trees)


def fit_and_score(
    fits: Sequence[tuple[GBTClassifier, float]],
    rows: DataFrame,
    held_out: Column,
    n_tasks: int,
) -> Iterator[DataFrame]:
    """Fit several (estimator, positive weight) pairs in shared passes over the rows that are not held out.

    All fits must use the same vector column, seed and bins. As models finish, yield each row's ``held_out``,
    ``label`` and ``score`` per model, with ``fit`` holding the model's index in ``fits``. Materialise each
    DataFrame before advancing the iterator.
    """
    order = sorted(range(len(fits)), key=lambda fit_idx: -fits[fit_idx][0].getMaxIter())
    spark, (blocks, bins, rules) = rows.sparkSession, _prepare_blocks(
        [fits[i] for i in order], rows, held_out, n_tasks
    )
    for n_trees, (_, updated_blocks) in enumerate(
        _run_boosting_rounds(spark, blocks, bins, rules), 1
    ):
        if finished := {
            root: fit_idx
            for root, fit_idx in enumerate(order)
            if rules[root].n_trees == n_trees
        }:
            schema = "fit int, held_out boolean, label int, scores array<double>"
            scores_df = spark.createDataFrame(
                updated_blocks.flatMap(partial(_scores, finished)),
                schema,
                verifySchema=False,
            )
            yield scores_df.select(
                "fit", "held_out", "label", explode("scores").alias("score")
            )


def _prepare_blocks(
    fits: Sequence[tuple[GBTClassifier, float]],
    rows: DataFrame,
    held_out: Column,
    n_tasks: int,
) -> tuple[RDD, Bins, list[Rules]]:
    """Fit feature bins on the training rows, then repartition all rows and pack them into binned blocks."""
    ship_package(rows.sparkSession)
    ((vector_col, seed, max_bins, positive_weight),) = {
        (settings.getFeaturesCol(), settings.getSeed(), settings.getMaxBins(), weight)
        for settings, weight in fits
    }
    weight = when(col("label") == 1, positive_weight).otherwise(1.0).alias("weight")
    key = xxhash64("app_id", vector_col, lit(seed)).alias("key")
    entries_df = rows.select(
        "label", held_out.alias("held_out"), weight, key, *stored_entries(vector_col)
    )
    train_df = entries_df.filter(~col("held_out"))
    n_rows = train_df.count()
    bins = Bins.fit(train_df, len(rows.first()[vector_col]), n_rows, max_bins)
    # Residuals are bounded by 4, so with this fixed-point unit their weighted sum fits in an int64.
    unit = 2.0 ** (math.ceil(math.log2(n_rows * max(1.0, positive_weight))) - 60)
    param_names = (
        "maxIter",
        "maxDepth",
        "minInstancesPerNode",
        "minInfoGain",
        "subsamplingRate",
        "stepSize",
    )
    rules = [
        Rules(*map(settings.getOrDefault, param_names), positive_weight, unit)
        for settings, _ in fits
    ]
    partitioned_df = entries_df.drop("weight").repartition(n_tasks, "key")
    packed_df = partitioned_df.mapInArrow(
        partial(_pack_blocks, bins, rules), "block binary"
    )
    return packed_df.rdd.map(lambda row: pickle.loads(row.block)), bins, rules


def _pack_blocks(
    bins: Bins, fits: list[Rules], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_group in itertools.batched(batches, _BATCHES_PER_BLOCK):
        table = pa.Table.from_batches(batch_group).sort_by("held_out")
        bundles = bins.bundle(
            *bins.pack(
                table["indices"].combine_chunks(), table["values"].combine_chunks()
            )
        )
        n_train = int((~table["held_out"].to_numpy()).sum())
        label = table["label"].to_numpy().astype(np.int8)
        key = (
            table["key"]
            .to_numpy()[: n_train * any(fit.share < 1 for fit in fits)]
            .astype(np.uint64)
        )
        block = _Block(bundles, n_train, key, label, [np.zeros(len(label))] * len(fits))
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _run_boosting_rounds(
    spark: SparkSession, blocks: RDD, bins: Bins, fits: list[Rules]
) -> Iterator[tuple[np.ndarray, RDD]]:
    """Yield each round's tree nodes and the blocks with updated margins.

    ``fits`` must be sorted by descending tree count.
    """
    previous_blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    with workspace.RollingCheckpoint(spark) as checkpoint:
        try:
            for round_idx in range(fits[0].n_trees):
                if round_idx % _TREES_PER_CHECKPOINT == 0:
                    checkpoint.store(blocks)
                active_fits = [fit for fit in fits if round_idx < fit.n_trees]
                nodes = _grow_trees(blocks, bins, active_fits, round_idx)
                if previous_blocks is not blocks:
                    previous_blocks.unpersist()
                rules = _stack_rules(active_fits).of(nodes["root"])
                values = (rules.step if round_idx else 1.0) * splits.weights_and_means(
                    nodes, rules
                )[1]
                previous_blocks, blocks = blocks, blocks.map(
                    partial(
                        _update_margins,
                        _build_routing_table(nodes),
                        values,
                        active_fits,
                    )
                )
                yield nodes, blocks.persist(StorageLevel.MEMORY_AND_DISK)
        finally:
            previous_blocks.unpersist()
            blocks.unpersist()


def _grow_trees(blocks: RDD, bins: Bins, fits: list[Rules], number: int) -> np.ndarray:
    """Grow one tree on each fit's residuals for boosting round ``number``.

    Each pass aggregates only the smaller child of a split and derives its sibling by histogram subtraction.
    """
    n_bins, rules, roots = len(bins.upper), _stack_rules(fits), np.arange(len(fits))
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), _MOST_TASKS_PER_MERGE))
    )
    nodes = splits.create_leaves(0, roots, np.zeros((3, len(fits))))

    def aggregate_histograms(asked: np.ndarray, depth: int) -> _KeyedSums:
        aggregate_partition = partial(
            _build_histograms,
            _build_routing_table(nodes),
            asked,
            nodes["root"][asked],
            depth,
            n_bins,
            fits,
            number,
        )
        return blocks.mapPartitions(aggregate_partition).treeReduce(
            _merge_sums, reduce_depth
        )

    def grow_level(level: Level, depth: int) -> None:
        nonlocal nodes
        nodes = splits.split(nodes, level, bins, rules)
        should_expand = (nodes["span"][level.nodes] > 0) & (
            depth < rules.max_depth[nodes["root"][level.nodes]]
        )
        pass_ids = (
            np.cumsum(
                np.bincount(level.place, minlength=len(should_expand)) * should_expand
            )
            // _MOST_SUMS_PER_PASS
        )
        for pass_id in np.unique(pass_ids[should_expand]):
            parents = level.only(should_expand & (pass_ids == pass_id))
            child, row_counts = nodes["child"][parents.nodes], nodes["sums"][:, :2].sum(
                axis=1
            )
            second_is_smaller = row_counts[child + 1] < row_counts[child]
            (keys, child_sums), sums = aggregate_histograms(
                child + second_is_smaller, depth
            ), np.zeros_like(parents.sums)
            sums[:, (parents.place * (n_bins + 1) + parents.bin).searchsorted(keys)] = (
                child_sums
            )
            grow_level(
                parents.divided(
                    child + second_is_smaller, child + ~second_is_smaller, sums
                ),
                depth + 1,
            )

    keys, sums = aggregate_histograms(roots, 0)
    node_idx, bin_idx = np.divmod(keys, n_bins + 1)
    is_total = bin_idx == n_bins
    nodes["sums"] = sums[:, is_total].T
    grow_level(
        Level(roots, node_idx[~is_total], bin_idx[~is_total], sums[:, ~is_total]), 1
    )
    return nodes


def _build_histograms(
    routes: np.ndarray,
    asked: np.ndarray,
    roots: np.ndarray,
    depth: int,
    n_bins: int,
    fits: list[Rules],
    number: int,
    blocks: Iterable[_Block],
) -> Iterator[_KeyedSums]:
    """Aggregate sampled rows by node index in ``asked`` and by bin. The extra bin ``n_bins`` holds root totals."""
    _exclude_imports_from_gc()
    multiplier = np.random.default_rng(number).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    indices_by_root = {root: np.flatnonzero(roots == root) for root in np.unique(roots)}
    rank_by_node = np.full(routes.shape[1], -1)
    for node_idx in indices_by_root.values():
        rank_by_node[asked[node_idx]] = np.arange(len(node_idx))
    keys = np.zeros(0, int)
    sums = np.zeros((2, 0), int)
    for block in blocks:
        parts = [(keys, sums)]
        sample_hashes = block.key * multiplier
        traversal = _TreeTraversal(routes, block.rows)
        for root, node_idx in indices_by_root.items():
            fit = fits[root]
            rows = (
                np.flatnonzero(sample_hashes < int(fit.share * 2**64))
                if fit.share < 1
                else np.arange(block.n_train)
            )
            ranks = rank_by_node.take(traversal.down(root, depth, rows))
            matched_idx = np.flatnonzero(ranks >= 0)
            rows = rows.take(matched_idx)
            ranks = ranks.take(matched_idx)
            gradient_stats = _compute_gradient_stats(
                block.label.take(rows), block.margins[root].take(rows), fit, number
            )
            ranks, codes, code_sums = _sum_by_code(
                block.rows, rows, ranks, len(node_idx), gradient_stats
            )
            bin_idx = block.rows.bins.T.take(codes, axis=0).ravel()
            entry_idx = np.flatnonzero(bin_idx < n_bins)
            group_idx = entry_idx // len(block.rows.bins)
            parts.append(
                (
                    node_idx.take(ranks.take(group_idx)) * (n_bins + 1)
                    + bin_idx.take(entry_idx),
                    code_sums.take(group_idx, 1),
                )
            )
            if not depth:
                parts.append(
                    (
                        node_idx * (n_bins + 1) + n_bins,
                        gradient_stats.sum(axis=1, keepdims=True),
                    )
                )
        keys, sums = _merge_sums(*parts)
    yield keys, np.stack([sums[0] & (2**32 - 1), sums[0] >> 32, sums[1]])


@cache
def _exclude_imports_from_gc() -> None:
    """Exclude existing objects from garbage collection, once per worker.

    Workers collect garbage after every task, and scanning all imported modules takes longer than a pass.
    """
    gc.freeze()


def _compute_gradient_stats(
    label: np.ndarray, margin: np.ndarray, fit: Rules, number: int
) -> np.ndarray:
    """Return each row's packed class count (upper 32 bits for positives) and weighted fixed-point residual.

    The residual is the label as -1 or 1 for the first tree, and the negative log loss gradient for later trees.
    """
    label = label.astype(int)
    class_scales = np.array([-1, fit.positive_weight]) * (4 if number else 2) / fit.unit
    with np.errstate(over="ignore"):
        residual = class_scales.take(label) / (1 + np.exp((4 * label - 2) * margin))
    return np.stack([1 << (32 * label), np.rint(residual).astype(int)])


def _sum_by_code(
    bundles: Bundles,
    rows: np.ndarray,
    ranks: np.ndarray,
    n_ranks: int,
    gradient_stats: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group ``rows`` by node rank and bundle code, and return each group's rank, code and summed statistics."""
    codes = bundles.codes.take(rows, axis=1)
    n_codes = bundles.bins.shape[1]
    if n_ranks * n_codes > _MOST_SUMS_PER_ADDEND * codes.size:
        keys, sums = _merge_sums(
            ((ranks * n_codes + codes).ravel(), np.tile(gradient_stats, len(codes)))
        )
    else:
        sums = np.zeros((2, n_ranks * n_codes), int)
        offsets = ranks * n_codes
        for code in codes:
            keys = offsets + code
            np.add.at(sums[0], keys, gradient_stats[0])
            np.add.at(sums[1], keys, gradient_stats[1])
        keys = np.flatnonzero(sums[0] > 0)
        sums = sums.take(keys, axis=1)
    ranks = keys // n_codes
    return ranks, keys - ranks * n_codes, sums


def _merge_sums(*parts: _KeyedSums) -> _KeyedSums:
    """Merge partial sums by key and return them in key order."""
    keys, sums = (np.concatenate(arrays, axis=-1) for arrays in zip(*parts))
    order = keys.argsort(kind="stable")
    keys = keys.take(order)
    starts = np.flatnonzero(np.diff(keys, prepend=-1) != 0)
    return keys.take(starts), np.add.reduceat(sums.take(order, axis=1), starts, axis=1)


def _stack_rules(fits: list[Rules]) -> Rules:
    return Rules(*map(np.array, zip(*fits)))


def _build_routing_table(nodes: np.ndarray) -> np.ndarray:
    return np.array(
        [nodes[name] for name in ("child", "feature", "low", "span")], np.int32
    )


class _TreeTraversal:
    """Vectorised tree traversal for rows with bundled features."""

    def __init__(self, routes: np.ndarray, bundles: Bundles):
        self._bundles, (self._child, feature) = bundles, routes[:2].astype(int)
        self._low, self._span = routes[2:].astype(bundles.bins.dtype)
        self._first_code = bundles.bundle.take(feature) * bundles.codes.shape[1]
        self._first_bin = bundles.place.take(feature) * bundles.bins.shape[1]

    def down(self, root: int, depth: int, rows: np.ndarray) -> np.ndarray:
        """Return each row's node ``depth`` levels below ``root``, or its leaf if it reaches one earlier."""
        node = root
        for _ in range(depth):
            code = self._bundles.codes.take(self._first_code.take(node) + rows)
            bin_idx = self._bundles.bins.take(self._first_bin.take(node) + code)
            # Bin indices are unsigned, so an index below ``low`` wraps around and falls outside the span.
            node = self._child.take(node) + (
                bin_idx - self._low.take(node) < self._span.take(node)
            )
        return node if depth else np.full(len(rows), root)


def _update_margins(
    routes: np.ndarray, values: np.ndarray, fits: list[Rules], block: _Block
) -> _Block:
    """Add each new tree's predictions to its fit's margins, and drop the margins of fits that finished earlier."""
    traversal = _TreeTraversal(routes, block.rows)
    rows = np.arange(len(block.label))
    deltas = (
        values.take(traversal.down(root, fit.max_depth, rows))
        for root, fit in enumerate(fits)
    )
    return block._replace(
        margins=[margin + delta for margin, delta in zip(block.margins, deltas)]
    )


def _scores(places: dict[int, int], block: _Block) -> Iterator[tuple]:
    held_out = np.arange(len(block.label)) >= block.n_train
    for (root, fit_idx), is_held_out, label in itertools.product(
        places.items(), (False, True), (0, 1)
    ):
        margin = block.margins[root][(held_out == is_held_out) & (block.label == label)]
        with np.errstate(over="ignore"):
            scores = 1 / (1 + np.exp(-2 * margin))
        yield fit_idx, is_held_out, label, scores.tolist()


def _to_spark_model(
    spark: SparkSession,
    settings: GBTClassifier,
    bins: Bins,
    rules: Rules,
    trees: list[np.ndarray],
) -> GBTClassificationModel:
    """Write the trees in Spark ML's persistence format and load the model. Nodes have gains but no impurities."""

    def build_metadata_json(class_name: str, params: dict, **extra) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header
            | {"uid": settings.uid, "paramMap": params, "defaultParamMap": {}, **extra}
        )

    def serialise_node(number: int, node: np.void, weight: float, mean: float) -> tuple:
        child = int(node["child"])
        count = int(node["sums"][:2].sum())
        children = (-1, -1)
        split = (-1, [], -1)
        if node["span"]:
            children = (
                (child, child + 1) if node["low"] > node["cut"] else (child + 1, child)
            )
            split = (int(node["feature"]), [float(bins.upper[node["cut"]])], -1)
        return (
            number,
            mean,
            math.nan,
            [weight, weight * mean, math.nan],
            count,
            float(node["gain"]),
            *children,
            split,
        )

    node_rows = [
        (tree_id, serialise_node(node_id, node, float(weight), float(mean)))
        for tree_id, tree in enumerate(trees)
        for node_id, (node, weight, mean) in enumerate(
            zip(tree, *splits.weights_and_means(tree, rules))
        )
    ]
    tree_metadata = build_metadata_json(
        "regression.DecisionTreeRegressionModel",
        {"featuresCol": settings.getFeaturesCol()},
    )
    tree_rows = [
        (tree_id, tree_metadata, rules.step if tree_id else 1.0)
        for tree_id in range(len(trees))
    ]
    params = {param.name: value for param, value in settings.extractParamMap().items()}
    model_metadata = build_metadata_json(
        "classification.GBTClassificationModel",
        params,
        numFeatures=bins.width,
        numTrees=len(trees),
    )
    folder = workspace.create_scratch_folder(spark)
    workspace.put_bytes(
        spark,
        workspace.child(folder, "metadata", "part-00000"),
        model_metadata.encode(),
    )
    spark.createDataFrame(node_rows, _NODE_SCHEMA).write.parquet(
        workspace.child(folder, "data")
    )
    spark.createDataFrame(tree_rows, _TREE_SCHEMA).write.parquet(
        workspace.child(folder, "treesMetadata")
    )
    return GBTClassificationModel.load(folder)
