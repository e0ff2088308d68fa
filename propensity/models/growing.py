"""Level-wise training of Gini trees from distributed histograms by node, feature and value.

MLlib uses dense histograms, takes time quadratic in a feature's cardinality, and draws bootstrap
samples that depend on partitioning. Here each level is one aggregation over the observed values,
so even a free-text column's cost is bounded by its row count, and all randomness is hash-based.
The result is converted to an MLlib model by :mod:`~propensity.models.tree_files`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    first,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from propensity.functions.literals import nested_literal
from propensity.models.cell_blocks import SplitStep, compute_level_histograms
from propensity.models.vectors import Vectorizer

# Smaller gains are floating-point noise, and splitting on them would not lower the impurity.
MIN_GAIN = 1e-14

# Up to this many distinct values of a feature per block, cells are routed through a split with a
# lookup mask over all values. Above it, only the node's own values are matched against its codes.
MAX_INLINE_ENTRIES = 8192


@dataclass
class Node:
    """A tree node, numbered in heap order: the root is 1 and node i has children 2i and 2i + 1.

    An internal node routes a row left if its ``slot`` value is <= ``threshold`` or in
    ``left_codes``. ``gain`` is the decrease in label variance, or half that in Gini impurity.
    """

    tree: int
    number: int
    negative: float = 0.0
    positive: float = 0.0
    slot: int | None = None
    threshold: float | None = None
    left_codes: Sequence[float] = ()
    gain: float = 0.0


def grow_trees(
    blocks_df: DataFrame,
    vectorizer: Vectorizer,
    n_trees: int,
    max_depth: int,
    select_slots: Callable[[Node], list[int]],
) -> list[Node]:
    """Grow all trees level by level and return their nodes, parents before children.

    ``blocks_df`` comes from :func:`~propensity.models.cell_blocks.pack_blocks` and is scanned once
    per level. Only the best splits are collected to the driver.
    """
    level = [Node(tree, 1) for tree in range(n_trees)]
    nodes, steps_by_level = list(level), []
    for depth in range(1, max(max_depth, 1) + 1):
        children = {}
        counts_df = compute_level_histograms(
            blocks_df,
            steps_by_level,
            list(map(select_slots, level)),
            MAX_INLINE_ENTRIES,
        )
        for split in _best_splits(counts_df, vectorizer):
            node = level[split.node]
            node.negative, node.positive = split.all_negative, split.all_positive
            if split.gain > MIN_GAIN and depth <= max_depth:
                children[split.node] = _split(node, split)
                nodes += children[split.node]
        if not children or depth == max_depth:
            break
        steps, level = _plan_next_level(level, children)
        if not level:
            break
        steps_by_level.append(steps)
    return nodes


def _best_splits(counts_df: DataFrame, vectorizer: Vectorizer) -> list[Row]:
    """Find each node's best split, breaking ties by lowest slot, then lowest sort key (``place``).

    Numeric features are sorted by value. Categories are sorted by positive rate, since the optimal
    subset is always a prefix of that order (Breiman et al., 1984). Equal rates go to the same side.
    """
    n_codes = nested_literal(vectorizer.slot_sizes, "array<int>")[col("slot")]
    is_one_hot = (n_codes > 0) & lit(vectorizer.one_hot)
    positive_rate = expr("positive / (negative + positive)")
    weight_sums = [F.sum(name).alias(name) for name in ("negative", "positive")]
    candidates_df = (
        counts_df.groupBy("node", "slot", "value")
        .agg(*weight_sums)
        .withColumn(
            "place",
            when((n_codes > 0) & ~is_one_hot, positive_rate).otherwise(col("value")),
        )
    )
    # The model stores a node's code list anyway, so holding its counts in one task is acceptable.
    window = Window.partitionBy("node", "slot").orderBy("place")
    sums = {}
    for name in ("negative", "positive"):
        full_window = window.rangeBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_total = F.sum(name).over(window)
        sums[f"all_{name}"] = F.sum(name).over(full_window)
        sums[f"left_{name}"] = when(is_one_hot, col(name)).otherwise(running_total)
    left = expr("left_negative + left_positive")
    total = expr("all_negative + all_positive")
    excess = col("left_positive") - col("all_positive") * left / total
    is_dropped_code = is_one_hot & (col("place") == n_codes - 1)
    gain = zeroifnull(
        when(~is_dropped_code, try_divide(excess**2, left * (total - left)))
    )
    rank_key = struct((-gain).alias("loss"), "slot", "place", *sums)
    scored_df = candidates_df.repartition("node").withColumns(sums)
    scored_df = scored_df.withColumn(
        "best", F.min(rank_key).over(Window.partitionBy("node"))
    )
    is_left = when(is_one_hot, expr("place = best.place")).otherwise(
        expr("place <= best.place")
    )
    left_code = when(expr("slot = best.slot") & (n_codes > 0) & is_left, col("value"))
    best_df = scored_df.groupBy("node").agg(
        first("best").alias("best"), collect_list(left_code).alias("left_codes")
    )
    return sorted(
        best_df.selectExpr(
            "node", "best.*", "-best.loss AS gain", "left_codes"
        ).collect()
    )


def _split(node: Node, split: Row) -> list[Node]:
    """Apply the split to the node in place and return its two children."""
    node.slot, node.gain, node.left_codes = (
        split.slot,
        split.gain,
        sorted(split.left_codes),
    )
    node.threshold = None if node.left_codes else split.place
    left = split.left_negative, split.left_positive
    right = node.negative - split.left_negative, node.positive - split.left_positive
    return [
        Node(node.tree, 2 * node.number, *left),
        Node(node.tree, 2 * node.number + 1, *right),
    ]


def _plan_next_level(
    level: list[Node], children: dict[int, list[Node]]
) -> tuple[list[SplitStep], list[Node]]:
    """Return the split steps that lead to impure children, and those children in the same order."""
    steps, next_level = [], []
    for node_idx, siblings in children.items():
        node = level[node_idx]
        is_impure = tuple(bool(child.negative and child.positive) for child in siblings)
        if any(is_impure):
            codes = np.array(node.left_codes)
            steps.append(
                SplitStep(node_idx, node.slot, node.threshold, codes, is_impure)
            )
            next_level += compress(siblings, is_impure)
    return steps, next_level
