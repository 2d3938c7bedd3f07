"""Vectorised split finding for a whole tree level, using histograms keyed by node and bin.

Each entry holds three sums: negative count, positive count and weighted residual. All are integers, so the
results do not depend on the order in which rows and tasks are aggregated.
"""

from typing import NamedTuple

import numpy as np

from claimcast.models.binning import Bins

# Relative gain differences below this tolerance, and gains below its square, are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-9

# Rows with a bin in ``[low, low + span)`` go to node ``child + 1``. All others, including zeros, go to
# ``child``, which for a leaf is the node itself. ``cut`` is the last bin on the left side of a split.
_NODE_DTYPE = np.dtype(
    [
        ("sums", int, 3),
        ("gain", float),
        *[(name, int) for name in ("root", "child", "feature", "low", "span", "cut")],
    ]
)


class Rules(NamedTuple):
    """Hyperparameters of one fit, or arrays of them for several. ``unit`` is the fixed-point scale of residuals."""

    n_trees: int
    max_depth: int
    min_rows: int
    min_gain: float
    share: float
    step: float
    positive_weight: float
    unit: float

    def of(self, roots: np.ndarray) -> "Rules":
        return Rules(*(values[roots] for values in self))


class Level(NamedTuple):
    """Sparse histograms for ``nodes`` at one tree level, omitting empty bins and each feature's zero bin.

    Entries are sorted by ``place`` (the index into ``nodes``), then by ``bin``.
    """

    nodes: np.ndarray
    place: np.ndarray
    bin: np.ndarray
    sums: np.ndarray

    def only(self, node_mask: np.ndarray) -> "Level":
        entry_idx = np.flatnonzero(node_mask.take(self.place))
        node_idx = (np.cumsum(node_mask) - 1).take(self.place.take(entry_idx))
        return Level(
            self.nodes[node_mask],
            node_idx,
            self.bin.take(entry_idx),
            self.sums.take(entry_idx, axis=1),
        )

    def divided(
        self, children: np.ndarray, siblings: np.ndarray, sums: np.ndarray
    ) -> "Level":
        """Build the next level from the ``sums`` of ``children``, deriving ``siblings`` by histogram subtraction."""
        sums = np.hstack([sums, self.sums - sums])
        non_empty = np.flatnonzero(sums[0] + sums[1] > 0)
        node_idx = np.append(self.place, self.place + len(children)).take(non_empty)
        return Level(
            np.append(children, siblings),
            node_idx,
            np.tile(self.bin, 2).take(non_empty),
            sums.take(non_empty, axis=1),
        )


def create_leaves(start_id: int, roots: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Create leaf nodes in the trees identified by ``roots``, with consecutive IDs from ``start_id``."""
    nodes = np.zeros(len(roots), _NODE_DTYPE)
    nodes["sums"], nodes["gain"], nodes["root"], nodes["child"] = (
        sums.T,
        -1,
        roots,
        start_id + np.arange(len(roots)),
    )
    return nodes


def weights_and_means(nodes: np.ndarray, rules: Rules) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's total sample weight and weighted mean residual."""
    negatives, positives, residual = nodes["sums"].T
    weight = negatives + rules.positive_weight * positives
    return weight, residual * rules.unit / np.where(weight > 0, weight, 1)


def split(nodes: np.ndarray, level: Level, bins: Bins, rules: Rules) -> np.ndarray:
    """Split each node in ``level`` whose best gain meets the minimum. Ties go to the first candidate."""
    rules, node_idx, feature = (
        rules.of(nodes["root"][level.nodes]),
        level.place,
        bins.feature.take(level.bin),
    )
    above_zero = level.bin > bins.zeros.take(feature)
    is_segment_start = (
        np.diff(2 * (node_idx * bins.width + feature) + above_zero, prepend=-1) != 0
    )
    tail_sums = _cumulative_tail_sums(level.sums, is_segment_start, above_zero)
    rest_sums = nodes["sums"][level.nodes].T.take(node_idx, axis=1) - tail_sums
    tail_weight, rest_weight = (
        sums[0] + rules.positive_weight.take(node_idx) * sums[1]
        for sums in (tail_sums, rest_sums)
    )
    with np.errstate(invalid="ignore"):
        gains = (
            tail_weight
            * rest_weight
            * (
                (tail_sums[2] / tail_weight - rest_sums[2] / rest_weight)
                * rules.unit.take(node_idx)
                / (tail_weight + rest_weight)
            )
            ** 2
        )
    gains[
        np.minimum(tail_sums[0] + tail_sums[1], rest_sums[0] + rest_sums[1])
        < rules.min_rows.take(node_idx)
    ] = 0
    max_gain = np.zeros(len(level.nodes))
    np.maximum.at(max_gain, node_idx, gains)
    gain_threshold = np.where(
        max_gain < np.maximum(rules.min_gain, _ROUNDING_TOLERANCE**2),
        np.inf,
        max_gain * (1 - _ROUNDING_TOLERANCE),
    )
    candidates = np.flatnonzero(gains >= gain_threshold.take(node_idx))
    best = candidates[np.diff(node_idx[candidates], prepend=-1) != 0]

    parents = level.nodes[node_idx[best]]
    feature = feature[best]
    above_zero = above_zero[best]
    split_bin = np.where(
        above_zero,
        np.where(is_segment_start[best], bins.zeros[feature], level.bin[best - 1]),
        level.bin[best],
    )
    low, high = np.where(
        above_zero,
        (split_bin + 1, bins.starts[feature + 1]),
        (bins.starts[feature], split_bin + 1),
    )
    child_sums = np.stack([rest_sums[:, best], tail_sums[:, best]], axis=-1).reshape(
        3, -1
    )
    updated_nodes = np.append(
        nodes, create_leaves(len(nodes), nodes["root"][parents].repeat(2), child_sums)
    )
    split_fields = {
        "gain": gains[best],
        "feature": feature,
        "low": low,
        "span": high - low,
        "cut": split_bin,
    }
    for name, values in (
        split_fields | {"child": np.arange(len(nodes), len(updated_nodes), 2)}
    ).items():
        updated_nodes[name][parents] = values
    return updated_nodes


def _cumulative_tail_sums(
    sums: np.ndarray, is_segment_start: np.ndarray, above_zero: np.ndarray
) -> np.ndarray:
    """Return the sum of each bin and all bins further from zero in its segment.

    A segment holds the bins on one side of zero for one node and feature; ``is_segment_start`` marks its lowest bin.
    """
    prefix_sums = np.zeros((3, len(is_segment_start) + 1), int)
    # Overflow is harmless here, as it cancels in the differences.
    np.cumsum(sums, axis=1, out=prefix_sums[:, 1:])
    bounds = np.append(np.flatnonzero(is_segment_start), len(is_segment_start))
    segment = np.cumsum(is_segment_start)
    entry_idx = np.arange(len(is_segment_start))
    start = np.where(above_zero, entry_idx, bounds.take(segment - 1))
    end = np.where(above_zero, bounds.take(segment), entry_idx + 1)
    return prefix_sums.take(end, axis=1) - prefix_sums.take(start, axis=1)
