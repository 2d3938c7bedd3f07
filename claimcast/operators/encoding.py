"""One-hot encoding and standardisation, fitted on training data only.

An encoded row has one indicator per training level, ordered by category and then by code point,
followed by the numeric features. Levels are stored in a lookup table and joined to the input, so the
vocabulary size is not limited: a category's levels are broadcast if their estimated size is small
enough, and otherwise use a skew-aware join that salts hot keys.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    floor,
    inline,
    isnull,
    lit,
    octet_length,
    stddev_pop,
    struct,
    when,
)

from claimcast import workspace
from claimcast.functions.columns import explode_records, coalesce_zero
from claimcast.operators.features import Features, stack_categories
from claimcast.operators.joins import skew_aware_left_join
from claimcast.operators.ordering import assign_row_numbers
from claimcast.sources import sinks

MOST_BROADCAST_BYTES = 32 * 2**20
_LEVEL_OVERHEAD_BYTES = 48

# Makes Spark ML treat every vector element as numeric, overriding metadata from upstream stages.
_EMPTY_ML_METADATA = {"ml_attr": {}}


def compute_scaling_statistics(train_df: DataFrame, features: Features) -> DataFrame:
    """Compute the count, mean and scale of each numeric feature, ignoring nulls.

    The scale is the population standard deviation, or 1 for a constant column.
    """
    stats_df = train_df.agg(
        *[
            struct(
                lit(name).alias("feature"),
                F.count(name).alias("n_values"),
                avg(name).alias("mean"),
                when(F.min(name) == F.max(name), 1.0)
                .otherwise(stddev_pop(name))
                .alias("scale"),
            ).alias(name)
            for name in features.numbers
        ]
    )
    return stats_df.select(inline(array(*features.numbers)))


def fit_scaling(
    train_df: DataFrame, features: Features
) -> dict[str, tuple[float | None, float | None]]:
    """Return the mean and scale of each numeric feature."""
    statistics = (
        compute_scaling_statistics(train_df, features).collect()
        if features.numbers
        else []
    )
    return {row.feature: (row.mean, row.scale) for row in statistics}


def standardise_column(name: str, mean: float | None, scale: float | None) -> Column:
    """Standardise a column by subtracting ``mean`` and dividing by ``scale``."""
    return (col(name) - lit(mean).cast("double")) / lit(scale).cast("double")


@dataclass(frozen=True)
class Encoder:
    """Feature encoder with fitted category levels and, optionally, each numeric feature's mean and scale."""

    features: Features
    levels: DataFrame
    level_counts: tuple[int, ...]
    level_bytes: tuple[int, ...]
    scaling: dict[str, tuple[float | None, float | None]] | None = None

    @classmethod
    def fit(cls, train_df: DataFrame, features: Features) -> "Encoder":
        """Fit category levels on ``train_df``. Numeric features pass through unchanged; see ``with_scaling``."""
        category_position = array_position(
            lit(list(features.categories)), col("feature")
        )
        distinct_levels = (
            stack_categories(train_df, features)
            .distinct()
            .withColumn("place", category_position)
        )
        size_exprs = (lit(1), octet_length("level") + _LEVEL_OVERHEAD_BYTES)
        sum_exprs = [
            when(col("feature") == name, size)
            for name in features.categories
            for size in size_exprs
        ]
        indexed_levels, totals = assign_row_numbers(
            distinct_levels, ["place", "level"], "feature_index", *sum_exprs
        )
        levels = indexed_levels.select(
            "feature", "level", col("feature_index").cast("int")
        )
        return cls(features, levels, tuple(totals[::2]), tuple(totals[1::2]))

    def with_scaling(self, train_df: DataFrame) -> "Encoder":
        """Return a copy that standardises numeric features using statistics from ``train_df``."""
        return replace(self, scaling=fit_scaling(train_df, self.features))

    @property
    def n_indicators(self) -> int:
        return sum(self.level_counts)

    @property
    def width(self) -> int:
        return self.n_indicators + len(self.features.numbers)

    def with_indexes(self, rows: DataFrame) -> DataFrame:
        """Add ``<category>_index`` columns with each level's one-hot index, or null for an unseen level."""
        input_columns = rows.columns
        for name, size_bytes in zip(self.features.categories, self.level_bytes):
            lookup_df = self.levels.filter(col("feature") == name).select(
                col("level").alias(name), col("feature_index").alias(f"{name}_index")
            )
            can_broadcast = size_bytes <= MOST_BROADCAST_BYTES
            rows = (
                rows.join(broadcast(lookup_df), name, "left")
                if can_broadcast
                else skew_aware_left_join(rows, lookup_df, name)
            )
        return rows.select(
            *input_columns, *[f"{name}_index" for name in self.features.categories]
        )

    def number(self, name: str) -> Column:
        """Return a numeric feature column, standardised if scaling has been fitted."""
        return (
            col(name)
            if self.scaling is None
            else standardise_column(name, *self.scaling[name])
        )

    def entries(self, rows: DataFrame, *keep_columns: str) -> DataFrame:
        """Encode rows in long format, as ``feature_index``, ``feature`` and ``value``.

        The output is sparse: inactive indicators are omitted, as are zeros in unscaled numeric features.
        """
        indicator_records = [
            {
                "feature_index": col(f"{name}_index"),
                "feature": _indicator_name(lit(name), col(name)),
                "value": 1.0,
            }
            for name in self.features.categories
        ]
        numeric_records = [
            {"feature_index": index, "feature": name, "value": self.number(name)}
            for index, name in enumerate(self.features.numbers, self.n_indicators)
        ]
        entries = self.with_indexes(rows).select(
            *keep_columns, explode_records(indicator_records + numeric_records)
        )
        entries = entries.filter(col("feature_index").isNotNull())
        return (
            entries.filter(~col("value").eqNullSafe(0.0))
            if self.scaling is None
            else entries
        )

    def with_vectors(
        self, rows: DataFrame, leading_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Add a ``features`` ML vector of ``leading_columns`` and the encoded row. Null numeric features become 0."""
        return self.assemble(self.with_indexes(rows), leading_columns).select(
            *rows.columns, "features"
        )

    def assemble(
        self, rows: DataFrame, leading_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``with_vectors``, but for rows already indexed by ``with_indexes``."""
        # Unseen levels map to an extra last index, which OneHotEncoder drops.
        index_columns = {
            f"_slot_{name}": _with_nominal_metadata(
                coalesce(position, lit(count)), count + 1, f"_slot_{name}"
            )
            for name, position, count in self._level_positions()
        }
        vector_columns = [f"{index_column}_vector" for index_column in index_columns]
        encoded_df = rows.select("*", *index_columns.values())
        if index_columns:
            one_hot = OneHotEncoder(
                inputCols=list(index_columns), outputCols=vector_columns, dropLast=True
            )
            encoded_df = one_hot.fit(encoded_df).transform(encoded_df)
        return self._concatenate(
            encoded_df.drop(*index_columns),
            leading_columns,
            vector_columns,
            self.n_indicators,
            "features",
        )

    def assemble_pairs(
        self, rows: DataFrame, leading_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``assemble``, but add ``paired_features``, which packs two levels of a category into each element.

        The element is -1 for the first level, 1 for the second and 0 otherwise. Splitting on either side
        of 0 is equivalent to splitting on one of the two indicators, so a tree has the same candidate
        splits with half the dimensions.
        """
        vector_sizes = {}
        for name, position, count in self._level_positions():
            # Use at least two values, since Spark ML treats a single-valued nominal column as numeric.
            vector_column = f"_pairs_{name}"
            vector_size = max(2, math.ceil(count / 2))
            pair_index = _with_nominal_metadata(
                coalesce_zero(floor(position / 2)), vector_size, "_pair"
            )
            sign = coalesce_zero(position % 2 * 2 - 1)
            interaction = Interaction(
                inputCols=["_pair", "_sign"], outputCol=vector_column
            )
            rows = interaction.transform(
                rows.select("*", pair_index, sign.alias("_sign"))
            ).drop("_pair", "_sign")
            vector_sizes[vector_column] = vector_size
        return self._concatenate(
            rows,
            leading_columns,
            list(vector_sizes),
            sum(vector_sizes.values()),
            "paired_features",
        )

    def _level_positions(self) -> list[tuple[str, Column, int]]:
        """Return the name, within-category level index and level count of each non-empty category."""
        offsets = accumulate(self.level_counts, initial=0)
        categories = zip(self.features.categories, offsets, self.level_counts)
        return [
            (name, col(f"{name}_index") - offset, count)
            for name, offset, count in categories
            if count
        ]

    def _concatenate(
        self,
        rows: DataFrame,
        leading_columns: Sequence[str],
        vector_columns: Sequence[str],
        categorical_size: int,
        output_column: str,
    ) -> DataFrame:
        """Assemble ``leading_columns``, ``vector_columns`` and numeric features into one vector, dropping ``vector_columns``."""
        keep_columns = [name for name in rows.columns if name not in vector_columns]
        if self.width:
            numeric_columns = {
                f"_number_{name}": coalesce_zero(self.number(name))
                for name in self.features.numbers
            }
            assembler = VectorAssembler(
                inputCols=[*vector_columns, *numeric_columns],
                outputCol=output_column,
                handleInvalid="keep",
            )
            vector = col(output_column).alias(
                output_column,
                metadata={
                    "ml_attr": {"num_attrs": categorical_size + len(numeric_columns)}
                },
            )
            rows = assembler.transform(rows.withColumns(numeric_columns)).select(
                *keep_columns, vector
            )
        if not leading_columns:
            return rows
        final_assembler = VectorAssembler(
            inputCols=[*leading_columns, *rows.columns[len(keep_columns) :]],
            outputCol="_joined",
        )
        return final_assembler.transform(rows).select(
            *keep_columns,
            col("_joined").alias(output_column, metadata=_EMPTY_ML_METADATA),
        )

    def null_indexes(self) -> Column:
        """Return the indexes of a row's null numeric features, which the vector cannot distinguish from zeros."""
        numeric_features = enumerate(self.features.numbers, self.n_indicators)
        return array_compact(
            array(*[when(isnull(name), index) for index, name in numeric_features])
        )

    def feature_names(self) -> DataFrame:
        """Return the ``feature_index`` and ``feature`` name of every encoded column."""
        indicator_names = self.levels.select(
            "feature_index",
            _indicator_name(col("feature"), col("level")).alias("feature"),
        )
        numeric_names = explode_records(
            {"feature_index": index, "feature": name}
            for index, name in enumerate(self.features.numbers, self.n_indicators)
        )
        return indicator_names.unionByName(
            self.levels.sparkSession.range(1).select(numeric_names)
        )

    def save(self, folder: str) -> None:
        """Write the levels as a table, and the feature order and scaling as JSON."""
        sinks.write_table(self.levels, folder, "levels")
        metadata = {
            "categories": dict(zip(self.features.categories, self.level_counts)),
            "level_bytes": self.level_bytes,
            "numbers": self.features.numbers,
            "mean_and_scale": self.scaling,
        }
        sinks.write_json_document(
            self.levels.sparkSession, metadata, folder, "encoder.json"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoder":
        metadata = sinks.read_json_document(spark, folder, "encoder.json")
        return cls(
            Features(tuple(metadata["categories"]), tuple(metadata["numbers"])),
            spark.read.parquet(workspace.child(folder, "levels")),
            tuple(metadata["categories"].values()),
            tuple(metadata["level_bytes"]),
            metadata["mean_and_scale"],
        )


def _indicator_name(category: Column, level: Column) -> Column:
    return concat(category, lit("="), level)


def _with_nominal_metadata(value: Column, cardinality: int, name: str) -> Column:
    """Declare a column's cardinality in its ML metadata, so the encoding stage does not scan the data."""
    return value.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}}
    )
