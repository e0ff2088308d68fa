"""Decision tree grid search with one fit per set of cut points instead of one per grid point.

Trees are built greedily, so a shallow tree is a truncation of a deeper one with the same cut
points. Only the deepest is fitted, and its leaves are rolled up to evaluate the other depths.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit

from propensity.functions.literals import nested_literal
from propensity.models.examples import N_ROWS
from propensity.models.search import (
    FOLD_NO,
    GRID_POINT,
    Fold,
    GridSearch,
    max_concurrent_fits,
)
from propensity.models.tree import LEAF, Tree, node_depth_sql, numeric_distributions
from propensity.operators.reshape import union_all
from propensity.operators.roc import Roc
from propensity.sources.storage import checkpoint_reliably
from propensity.threads import run_concurrently


@dataclass
class _ParamGroup:
    """A family of grid points, keyed by index, whose trees in one fold differ only in depth."""

    cuts: Mapping[str, Sequence[float]]
    members: dict[int, Tree] = field(default_factory=dict)


def search_trees(
    folds: Sequence[Fold], settings: Sequence[Tree], metric: str = "auc"
) -> GridSearch:
    """Evaluate a grid of tree parameters. ``metric`` names a column of :meth:`Roc.metrics`."""
    spark = folds[0].held_out.spark
    grouping_tasks = {
        fold_no: partial(_group_grid_points, fold, settings)
        for fold_no, fold in enumerate(folds)
    }
    fit_tasks = {
        (fold_no, family_no): partial(
            _fit_and_count_leaves, folds[fold_no], fold_no, family
        )
        for fold_no, families in run_concurrently(spark, grouping_tasks).items()
        for family_no, family in enumerate(families)
    }
    leaves_df = union_all(
        run_concurrently(spark, fit_tasks, max_concurrent_fits(folds[0])).values()
    )
    curves = Roc.from_counts(_counts_by_score(leaves_df), [GRID_POINT, FOLD_NO])
    return GridSearch.judge(curves, settings, len(folds), metric)


def _group_grid_points(fold: Fold, settings: Sequence[Tree]) -> list[_ParamGroup]:
    """Group grid points that share the same encoding and cut points.

    Bin counts at or above the number of distinct values all produce the same cut points.
    """
    distributions = numeric_distributions(fold.training)
    cuts_by_bins = {
        n_bins: distributions.cuts(n_bins)
        for n_bins in {params.max_bins for params in settings}
    }
    families: dict[tuple, _ParamGroup] = {}
    for point, params in enumerate(settings):
        cuts = cuts_by_bins[params.max_bins]
        family = families.setdefault((params.one_hot, *cuts.items()), _ParamGroup(cuts))
        family.members[point] = params
    return list(families.values())


def _fit_and_count_leaves(fold: Fold, fold_no: int, family: _ParamGroup) -> DataFrame:
    """Fit the family's deepest tree and aggregate training weights and held-out counts by leaf."""
    training = fold.training
    deepest_params = max(family.members.values(), key=lambda params: params.max_depth)
    model = deepest_params.fit_with_cuts(training, family.cuts)

    train_df = training.examples.rows.withColumns(
        {"_weight": training.weight, N_ROWS: lit(0)}
    )
    held_out_df = fold.held_out.rows.withColumn("_weight", lit(0))
    assigned_df = model.with_leaf(train_df.unionByName(held_out_df))
    leaves_df = (
        assigned_df.withColumn("_label", col(training.examples.label).cast("int"))
        .groupBy(LEAF)
        .agg(
            expr("sum(_weight) AS weight"),
            expr("sum(_weight * _label) AS positive_weight"),
            expr(f"sum({N_ROWS} * _label) AS positives"),
            expr(f"sum({N_ROWS} * (1 - _label)) AS negatives"),
        )
    )
    trials = nested_literal(
        [
            {GRID_POINT: point, FOLD_NO: fold_no, "max_depth": params.max_depth}
            for point, params in family.members.items()
        ],
        f"array<struct<{GRID_POINT}: int, {FOLD_NO}: int, max_depth: int>>",
    )
    # Checkpoint to truncate lineage; otherwise every task in the final query receives every tree.
    return checkpoint_reliably(leaves_df.select("*", inline(trials)))


def _counts_by_score(leaves_df: DataFrame) -> DataFrame:
    """Roll leaves up to each trial's depth and count held-out positives and negatives by score."""
    ancestor = expr(
        f"shiftright({LEAF}, greatest({node_depth_sql(LEAF)} - max_depth, 0)) AS node"
    )
    held_out_sums = [
        expr("sum(positives) AS positives"),
        expr("sum(negatives) AS negatives"),
    ]
    return (
        leaves_df.groupBy(GRID_POINT, FOLD_NO, ancestor)
        .agg(expr("sum(positive_weight) / sum(weight) AS score"), *held_out_sums)
        .where("positives + negatives > 0")
        .groupBy(GRID_POINT, FOLD_NO, "score")
        .agg(*held_out_sums)
    )
