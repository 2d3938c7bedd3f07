"""Sparse feature binning: only non-zero entries are binned, so row size is independent of vector width."""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    unwrap_udt,
)

_MAX_LANES_PER_BUNDLE = 8
_MAX_COMBINATIONS = 256


def stored_entries(vector_col: str) -> list[Column]:
    """Return the ``indices`` and ``values`` stored in a sparse or dense vector."""
    vector_struct = unwrap_udt(col(vector_col))
    dense_indices = sequence(lit(0), size(vector_struct["values"]) - 1)
    return [
        coalesce(vector_struct["indices"], dense_indices).alias("indices"),
        vector_struct["values"].alias("values"),
    ]


class Bundles(NamedTuple):
    """Dictionary-encoded rows: ``codes`` holds, per bundle and row, the index of a ``bins`` column with one bin per lane.

    For each feature, ``bundle`` is its lane's bundle index and ``place`` is the lane's position in that column.
    """

    codes: np.ndarray
    bins: np.ndarray
    bundle: np.ndarray
    place: np.ndarray


@dataclass(frozen=True)
class Bins:
    """Globally indexed bins for all features, with each bin's ``feature`` and inclusive ``upper`` bound."""

    feature: np.ndarray
    upper: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, n_features: int, n_rows: int, max_bins: int) -> "Bins":
        """Bin each feature by weighted quantiles; ``df`` needs a random ``key``, a ``weight`` and ``stored_entries``.

        As in Spark ML, quantiles are estimated from about ``max_bins`` squared rows. Each feature's min and max
        are computed over all rows, so even the rarest categorical level gets a bin edge.
        """
        sample_df = df.filter(pmod("key", n_rows) < max_bins**2)
        total_weight = sample_df.agg(F.sum("weight")).first()[0] or 0.0
        entries = inline(arrays_zip("indices", "values"))
        ranges_df = (
            df.select(entries)
            .groupBy("indices")
            .agg(array(F.min("values"), F.max("values")).alias("ends"))
        )
        extremes_df = ranges_df.select(
            "indices", explode("ends").alias("values"), lit(0.0).alias("weight")
        )
        non_zero_df = (
            sample_df.select(entries, "weight")
            .unionByName(extremes_df)
            .filter(col("values") != 0)
        )
        weights_rdd = (
            non_zero_df.groupBy("indices", "values")
            .sum("weight")
            .rdd.map(lambda row: (row[0], row[1:]))
        )
        edges = (
            weights_rdd.groupByKey()
            .mapValues(
                lambda values: _compute_bin_edges(values, total_weight, max_bins)
            )
            .collectAsMap()
        )
        upper_bounds = [
            [*edges.get(feature, ()), np.inf] for feature in range(n_features)
        ]
        return cls(
            np.repeat(np.arange(n_features), [len(bounds) for bounds in upper_bounds]),
            np.concatenate(upper_bounds),
        )

    @property
    def width(self) -> int:
        return int(self.feature[-1]) + 1

    @cached_property
    def starts(self) -> np.ndarray:
        """The index of each feature's first bin, followed by the total number of bins."""
        return self.feature.searchsorted(np.arange(self.width + 1))

    @cached_property
    def zeros(self) -> np.ndarray:
        """The index of the bin containing zero for each feature."""
        return self.find(np.arange(self.width), 0.0)

    def find(self, features: np.ndarray, values: np.ndarray | float) -> np.ndarray:
        """Return the bin index for each (feature, value) pair."""
        # Complex numbers sort by their real part first.
        edges = self.feature.astype(complex)
        edges.imag = self.upper
        return edges.searchsorted(features + 1j * values)

    def pack(
        self, indices: pa.ListArray, values: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's lane and each row's bin per lane; missing entries use the last bin index plus one.

        A lane is shared by adjacent, mutually exclusive features, such as the one-hot levels of a category.
        """
        row = np.repeat(np.arange(len(values)), values.value_lengths())
        feature = indices.flatten().to_numpy()
        value = values.flatten().to_numpy()
        if not np.isfinite(value).all():
            raise ValueError("Features must not be NaN or infinite.")
        is_same_row = row[1:] == row[:-1]
        last_conflict = np.full(self.width, -1)
        np.maximum.at(
            last_conflict,
            feature[1:][is_same_row],
            feature[:-1][is_same_row].astype(last_conflict.dtype),
        )
        lane_starts = itertools.accumulate(
            range(self.width),
            lambda start, i: i if last_conflict[i] >= start else start,
        )
        feature_lanes = np.unique(list(lane_starts), return_inverse=True)[1]
        packed = np.full(
            (feature_lanes[-1] + 1, len(values)),
            len(self.upper),
            np.min_scalar_type(len(self.upper)),
        )
        packed[feature_lanes[feature], row] = self.find(feature, value)
        return feature_lanes, packed

    def bundle(self, feature_lanes: np.ndarray, packed: np.ndarray) -> Bundles:
        """Bundle low-cardinality packed lanes, such as flags. Bins containing zero are treated as missing entries."""
        codes, tables, lane_locations = [], [], []
        for lane_bins in packed:
            unique_bins, lane_codes = np.unique(lane_bins, return_inverse=True)
            n_lanes, n_codes = (
                tables[-1].shape if tables else (_MAX_LANES_PER_BUNDLE, 0)
            )
            if (
                n_lanes < _MAX_LANES_PER_BUNDLE
                and n_codes * len(unique_bins) <= _MAX_COMBINATIONS
            ):
                codes[-1] = codes[-1] * len(unique_bins) + lane_codes
                tables[-1] = np.vstack(
                    [
                        tables[-1].repeat(len(unique_bins), axis=1),
                        np.tile(unique_bins, n_codes),
                    ]
                )
            else:
                codes.append(lane_codes)
                tables.append(unique_bins[None])
            lane_locations.append((len(tables) - 1, len(tables[-1]) - 1))
        offsets = np.cumsum([0] + [table.shape[1] for table in tables])
        bin_lookup = np.full(
            (max(map(len, tables)), offsets[-1]), len(self.upper), packed.dtype
        )
        for offset, table in zip(offsets, tables):
            bin_lookup[: len(table), offset : offset + table.shape[1]] = table
        bin_lookup[np.isin(bin_lookup, self.zeros)] = len(self.upper)
        global_codes = (np.array(codes) + offsets[:-1, None]).astype(
            np.min_scalar_type(offsets[-1])
        )
        return Bundles(
            global_codes, bin_lookup, *np.array(lane_locations)[feature_lanes].T
        )


def _compute_bin_edges(
    non_zero: Iterable[tuple[float, float]], total_weight: float, max_bins: int
) -> list[float]:
    """Return midpoint edges for at most ``max_bins`` evenly weighted bins; the value zero gets any remaining weight."""
    weighted_values = list(non_zero)
    zero_weight = total_weight - sum(weight for _, weight in weighted_values)
    values, weights = zip(
        *sorted(
            weighted_values + [(0.0, zero_weight)] * (zero_weight > total_weight * 1e-9)
        )
    )
    edges = []
    for (low, high), (cum_weight, next_cum_weight) in zip(
        *map(itertools.pairwise, (values, itertools.accumulate(weights)))
    ):
        target = (len(edges) + 1) * total_weight / max_bins
        if len(values) <= max_bins or abs(cum_weight - target) < abs(
            next_cum_weight - target
        ):
            edges.append((low + high) / 2)
    return edges
