"""Scoring and feature attribution for models stored as tables of features and tree nodes.

A model's margin is the sum of its intercept, its linear terms (coefficient times scaled feature value)
and the leaf value reached in each tree. Along each decision path, the change in value from parent to
child node is attributed to the column that the parent splits on.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, pmod, when

from claimcast.operators.applications import DOCUMENT_CODES, build_code_column_names
from claimcast.operators.combine import union_all
from claimcast.operators.features import Features, build_feature_rows
from claimcast.operators.metrics import is_predicted_positive
from claimcast.session import ship_package
from claimcast.sources.schemas import STORED_FEATURES, STORED_MODELS, STORED_NODES
from claimcast.sources.tables import read_source

# Target number of feature and node rows per broadcast, at about 60 bytes each. Larger models are sharded.
ROWS_PER_BROADCAST = 1_000_000

_DOCUMENT_CODE_COLUMN = "document_cd"
_NO_CODE = "letters_without_a_match"
_TRAVERSALS_PER_BATCH = 1 << 18


class UndefinedModelError(ValueError):
    """Raised when a stored model is incomplete or invalid and cannot score every application."""


@dataclass(frozen=True)
class TabledModels:
    """Models backed by the ``stored_models``, ``stored_features`` and ``stored_nodes`` tables."""

    models: DataFrame
    features: DataFrame
    nodes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TabledModels":
        return cls(
            *(
                read_source(spark, folder, source)
                for source in (STORED_MODELS, STORED_FEATURES, STORED_NODES)
            )
        )

    @cached_property
    def document_codes(self) -> tuple[str, ...]:
        """The document codes that need a count column in the application table."""
        codes_df = (
            self.features.where(col("column_name") == _DOCUMENT_CODE_COLUMN)
            .select("level")
            .dropna()
            .distinct()
        )
        return tuple(
            dict.fromkeys(
                [*DOCUMENT_CODES, *sorted(row.level for row in codes_df.collect())]
            )
        )

    def score(self, applications: DataFrame) -> DataFrame:
        """Return ``model_id``, ``app_id``, ``score`` and ``prediction`` for every model and application."""
        is_logit = col("model_id").isin(
            [model.model_id for model in self._models if model.link == "logit"]
        )
        score = when(is_logit, 1 / (1 + exp(-col("margin")))).otherwise(col("margin"))
        scored_df = self.explain(applications).select(
            "model_id", "app_id", score.alias("score")
        )
        return scored_df.withColumn("prediction", is_predicted_positive().cast("int"))

    def explain(self, applications: DataFrame) -> DataFrame:
        """Each ``margin`` as the sum of a ``base`` and a contribution per column, all document codes as one."""
        features = Features.of(applications)
        code_columns = build_code_column_names(self.document_codes)
        # A null code matches no letter, so its count is 0. Like the other counts, it is null if no letter has a code.
        rows = build_feature_rows(applications, features).withColumn(
            _NO_CODE, col(code_columns[DOCUMENT_CODES[0]]) * 0
        )
        layout = _Layout(features, code_columns | {None: _NO_CODE})
        n_shards = max(
            1,
            math.ceil(
                (self.features.count() + self.nodes.count()) / ROWS_PER_BROADCAST
            ),
        )
        contributions_df = union_all(
            self._apply_part(rows, layout, shard_id, n_shards)
            for shard_id in range(n_shards)
        )
        sum_columns = ["base", *layout.groups]
        if n_shards > 1:
            contributions_df = contributions_df.groupBy("model_id", "app_id").agg(
                *[F.sum(name).alias(name) for name in sum_columns]
            )
        return contributions_df.select(
            "model_id",
            "app_id",
            sum(map(col, sum_columns)).alias("margin"),
            *sum_columns,
        )

    @cached_property
    def _models(self) -> list:
        models = self.models.collect()
        if unknown_links := {model.link for model in models} - {"logit", "identity"}:
            raise UndefinedModelError(f"Unknown links: {unknown_links}")
        return models

    def _apply_part(
        self, rows: DataFrame, layout: "_Layout", shard_id: int, n_shards: int
    ) -> DataFrame:
        """Compute contributions for one shard of linear terms and whole trees. Shard 0 includes the intercepts."""

        def collect_shard(df: DataFrame, *keys: str) -> pa.Table:
            return df.where(pmod(F.hash(*keys), lit(n_shards)) == shard_id).toArrow()

        terms = collect_shard(self.features, "feature_id")
        nodes = collect_shard(
            self.nodes.join(self.features, ["model_id", "feature_id"], "left"),
            "model_id",
            "tree",
        )
        ship_package(rows.sparkSession)
        model_shards = {}
        for model in self._models:
            model_filter = pc.field("model_id") == model.model_id
            intercept = model.intercept if shard_id == 0 else 0.0
            model_shards[model.model_id] = _ModelShard(
                layout,
                intercept,
                terms.filter(model_filter),
                nodes.filter(model_filter),
            )
        broadcast_shards = rows.sparkSession.sparkContext.broadcast(model_shards)

        def compute_contributions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for model_id, model in broadcast_shards.value.items():
                    id_columns = {
                        "model_id": np.full(len(batch), model_id),
                        "app_id": batch["app_id"],
                    }
                    contribution_columns = dict(
                        zip(layout.groups, model.contributions(batch).T)
                    )
                    yield pa.record_batch(
                        id_columns
                        | {"base": np.full(len(batch), model.base)}
                        | contribution_columns
                    )

        contribution_schema = ", ".join(
            f"{name} double" for name in ("base", *layout.groups)
        )
        return rows.mapInArrow(
            compute_contributions, f"model_id long, app_id long, {contribution_schema}"
        )


class _Layout:
    """Maps model input columns to the ``groups`` under which their contributions are reported."""

    def __init__(self, features: Features, code_columns: dict[str | None, str]):
        self.categories = features.categories
        self.columns = [*features.names, _NO_CODE]
        self._codes = code_columns
        column_groups = [
            _DOCUMENT_CODE_COLUMN if name in code_columns.values() else name
            for name in self.columns
        ]
        self.groups = list(dict.fromkeys(column_groups))
        self.group_of = np.array([self.groups.index(group) for group in column_groups])

    def slots(self, features: pa.Table) -> np.ndarray:
        """Return the index in ``columns`` of each feature's input column."""
        column_levels = zip(
            features["column_name"].to_pylist(), features["level"].to_pylist()
        )
        column_names = [
            self._codes[level] if name == _DOCUMENT_CODE_COLUMN else name
            for name, level in column_levels
        ]
        column_indexes = pd.Index(self.columns).get_indexer(column_names)
        if (column_indexes < 0).any() or 0 in features["scale"].to_numpy():
            raise UndefinedModelError(
                "A model uses a feature that it lacks, an unknown column or a scale of 0."
            )
        return column_indexes


class _ModelShard:
    """A subset of one model's linear terms and trees, stored as arrays."""

    def __init__(
        self, layout: _Layout, intercept: float, terms: pa.Table, nodes: pa.Table
    ):
        self._layout = layout
        is_leaf = pc.field("feature_id").is_null()
        splits = nodes.filter(~is_leaf)
        leaves = nodes.filter(is_leaf)
        levels = pa.chunked_array(
            [*terms["level"].chunks, *splits["level"].chunks], pa.string()
        )
        self._levels = levels.unique().drop_null()
        self._terms = self._described(terms, "coefficient")
        self._tests = self._described(splits, "threshold", "null_left")

        # Split nodes come first, so a node's index also indicates whether it is a leaf.
        nodes = pa.concat_tables([splits, leaves])
        tree, position, self._value = (
            nodes[name].to_numpy() for name in ("tree", "position", "value")
        )
        node_index = pd.MultiIndex.from_arrays([tree, position])
        if not node_index.is_unique:
            raise UndefinedModelError("A tree has two nodes at one position.")

        def find_nodes(trees: np.ndarray, positions: np.ndarray) -> np.ndarray:
            return node_index.get_indexer(pd.MultiIndex.from_arrays([trees, positions]))

        self._roots = frontier = find_nodes(
            np.unique(tree), np.ones(len(set(tree)), np.int64)
        )
        self._children = np.stack(
            [find_nodes(tree, 2 * position + side)[: len(splits)] for side in (0, 1)],
            axis=1,
        )
        while len(frontier):
            if (frontier < 0).any():
                raise UndefinedModelError("A tree lacks a node that a walk can reach.")
            frontier = self._children[frontier[frontier < len(splits)]].ravel()
        self.base = intercept + self._value[self._roots].sum()

    def contributions(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a contribution matrix with one row per application and one column per group."""
        layout = self._layout
        values = np.array(
            [
                (
                    self._numbered(batch[name], -1)
                    if name in layout.categories
                    else batch[name]
                )
                for name in layout.columns
            ]
        ).T
        contribs = (
            self._linear_shares(values) @ np.eye(len(layout.groups))[layout.group_of]
        )
        chunk_size = max(1, _TRAVERSALS_PER_BATCH // max(1, len(self._roots)))
        for start in range(0, len(values), chunk_size):
            self._walk(
                values[start : start + chunk_size], contribs[start : start + chunk_size]
            )
        return contribs

    def _numbered(self, levels: pa.Array, missing: int) -> np.ndarray:
        return pc.index_in(levels, self._levels).fill_null(missing).to_numpy()

    def _described(
        self, features: pa.Table, *extra_columns: str
    ) -> Sequence[np.ndarray]:
        param_arrays = [
            features[name].to_numpy() for name in ("mean", "scale", *extra_columns)
        ]
        return [
            self._layout.slots(features),
            self._numbered(features["level"], -2),
            *param_arrays,
        ]

    def _linear_shares(self, values: np.ndarray) -> np.ndarray:
        input_index, level, mean, scale, coefficient = self._terms
        slope = coefficient / scale
        contribs = np.zeros(values.shape)
        for column, term_mask in enumerate(
            input_index == np.arange(values.shape[1])[:, None]
        ):
            if column < len(self._layout.categories):
                # Reserve the last two entries for the null level (index -2) and all unseen levels (index -1).
                level_weights = np.zeros(len(self._levels) + 2)
                np.add.at(level_weights, level[term_mask], slope[term_mask])
                contribs[:, column] = level_weights[values[:, column].astype(int)]
            else:
                contribs[:, column] = values[:, column] * slope[term_mask].sum()
            contribs[:, column] -= slope[term_mask] @ mean[term_mask]
        return np.where(np.isnan(values), 0, contribs)

    def _walk(self, values: np.ndarray, contribs: np.ndarray) -> None:
        """Traverse all trees for all rows, one depth at a time, accumulating into ``contribs`` in place."""
        row, node = np.tile(
            np.arange(len(values)), len(self._roots)
        ), self._roots.repeat(len(values))
        while len(active := np.flatnonzero(node < len(self._children))):
            row, node = row[active], node[active]
            input_index, level, mean, scale, threshold, null_left = (
                column[node] for column in self._tests
            )
            value = values[row, input_index]
            x = (
                np.where(
                    input_index < len(self._layout.categories), value == level, value
                )
                - mean
            ) / scale
            child = self._children[
                node, 1 - ((x <= threshold) | (np.isnan(x) & null_left))
            ]
            flat_indexes = row * contribs.shape[1] + self._layout.group_of[input_index]
            contribs += np.bincount(
                flat_indexes, self._value[child] - self._value[node], contribs.size
            ).reshape(contribs.shape)
            node = child
