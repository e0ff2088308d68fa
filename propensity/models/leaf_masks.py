"""Vectorised forest scoring using leaf bitmasks instead of tree traversal.

Each feature value makes some leaves of each tree unreachable. With one bit per leaf, ANDing the
masks of a row's values leaves one bit set per tree: the exit leaf (after Lucchese et al., 2015).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from propensity.models.growing import Node

# A tree's leaf bitmask must fit in one 64-bit integer.
MAX_LEAVES = 64


def max_leaf_count(nodes: Sequence[Node]) -> int:
    """Return the number of leaves in the largest tree."""
    return max(Counter(node.tree for node in nodes if node.slot is None).values())


class LeafMasks:
    """Per-slot lookup tables of reachable-leaf bitmasks, with one column per tree.

    Rows are indexed by category code or, for numeric values, by the number of lower thresholds.
    """

    def __init__(self, nodes: Sequence[Node], slot_sizes: Sequence[int]):
        self.slot_sizes = slot_sizes
        self.thresholds = [
            np.unique(
                [node.threshold for node in nodes if node.slot == slot and not n_codes]
            )
            for slot, n_codes in enumerate(slot_sizes)
        ]
        leaf_probs = defaultdict(list)
        node_masks = Counter()
        for leaf in (node for node in nodes if node.slot is None):
            for shift in range(leaf.number.bit_length()):
                node_masks[leaf.tree, leaf.number >> shift] |= 1 << len(
                    leaf_probs[leaf.tree]
                )
            total = leaf.negative + leaf.positive
            leaf_probs[leaf.tree].append((leaf.negative / total, leaf.positive / total))
        self.shares = [np.array(leaf_probs[tree]) for tree in sorted(leaf_probs)]

        dtype = np.min_scalar_type(max(node_masks.values())).type
        root_masks = np.array(
            [node_masks[tree, 1] for tree in sorted(leaf_probs)], dtype
        )
        self.masks = [
            np.tile(root_masks, (n_codes + len(thresholds) + 1, 1))
            for n_codes, thresholds in zip(slot_sizes, self.thresholds, strict=True)
        ]
        for node in (node for node in nodes if node.slot is not None):
            left, right = (
                dtype(node_masks[node.tree, 2 * node.number + side]) for side in (0, 1)
            )
            self.masks[node.slot][:, node.tree] &= np.where(
                self._goes_left(node), ~right, ~left
            )

    def votes(self, slot_cols: Sequence[str]) -> Column:
        """Sum the trees' ``negative`` and ``positive`` probabilities, given a column per slot."""

        @arrow_udf("struct<negative: double, positive: double>")
        def forest_votes(*columns: pa.Array) -> pa.Array:
            sums = self._sums(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            return pa.StructArray.from_arrays(list(sums.T), ["negative", "positive"])

        return forest_votes(*[col(name).cast("double") for name in slot_cols])

    def _goes_left(self, node: Node) -> np.ndarray:
        """Return a boolean mask of the rows in the slot's lookup table that the node routes left."""
        n_codes = self.slot_sizes[node.slot]
        if not n_codes:
            return np.append(self.thresholds[node.slot] <= node.threshold, False)
        goes_left = np.zeros(n_codes + 1, bool)
        goes_left[np.array(node.left_codes, int)] = True
        # The last row handles invalid codes. As in MLlib, they go to the side with more categories.
        goes_left[-1] = len(node.left_codes) > n_codes // 2
        return goes_left

    def _places(self, slot: int, values: np.ndarray) -> np.ndarray:
        n_codes = self.slot_sizes[slot]
        if not n_codes:
            return self.thresholds[slot].searchsorted(values)
        is_valid_code = (
            (values >= 0) & (values < n_codes) & (values == np.floor(values))
        )
        return np.where(is_valid_code, values, n_codes).astype(np.intp)

    def _sums(self, slot_values: Sequence[np.ndarray]) -> np.ndarray:
        reachable = self.masks[0].take(self._places(0, slot_values[0]), axis=0)
        for slot, values in enumerate(slot_values[1:], 1):
            reachable &= self.masks[slot].take(self._places(slot, values), axis=0)
        sums = np.zeros((len(reachable), 2))
        # Accumulate one tree at a time to match MLlib's floating-point rounding.
        for probs, leaf_idx in zip(
            self.shares, np.bitwise_count(reachable - 1).T, strict=True
        ):
            sums += probs.take(leaf_idx, axis=0)
        return sums
