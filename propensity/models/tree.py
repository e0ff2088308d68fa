"""Decision tree classifiers using Gini impurity.

Trees are trained with MLlib's DecisionTreeRegressor. For a 0/1 label, variance is half the Gini
impurity, so both criteria select the same splits, and a leaf's mean is its positive class rate.
DecisionTreeClassifier is avoided because it merges sibling leaves that predict the same class,
coarsening the probabilities used to rank leads, and orders categories by positive count, which can
miss the best split. When a feature's cardinality is too high for MLlib, the same splits are
computed from aggregated counts.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, get, when

from propensity.functions.literals import nested_literal
from propensity.models.cell_blocks import pack_blocks
from propensity.models.classifier import Classifier
from propensity.models.examples import TrainingSet
from propensity.models.growing import MIN_GAIN, grow_trees
from propensity.models.tree_files import to_regression_tree_model, leaf_weights
from propensity.models.vectors import MLLIB_COLUMNS, VECTOR, WEIGHT, Vectorizer
from propensity.operators.joins import left_join
from propensity.operators.quantiles import Distributions
from propensity.operators.sampling import SEED
from propensity.sources.tables import local_table

# Node IDs use heap indexing: the root is 1, and node i has left child 2i and right child 2i + 1.
LEAF = "leaf_id"

# MLlib is faster up to this cardinality; its training time is quadratic in the category count.
MLLIB_CATEGORIES = 2048

_SPLIT_LINE = re.compile(r"If \(feature (\d+) (?:<= (\S+)|in \{(.*)\})\)")


@dataclass(frozen=True)
class Tree:
    """Decision tree hyperparameters. ``max_bins`` applies only to numeric features."""

    max_depth: int = 5
    max_bins: int = 32
    one_hot: bool = False

    def fit(self, training: TrainingSet) -> TreeModel:
        """Fit a decision tree on the weighted training set."""
        return self.fit_with_cuts(
            training, numeric_distributions(training).cuts(self.max_bins)
        )

    def fit_with_cuts(
        self, training: TrainingSet, cuts: Mapping[str, Sequence[float]]
    ) -> TreeModel:
        """Fit a decision tree using bin edges precomputed for ``max_bins``."""
        vectorizer = Vectorizer(
            training.examples.features, training.codes, cuts, self.one_hot
        )
        max_cardinality = max(vectorizer.slot_sizes)
        # MLlib also rejects features with more categories than training examples.
        if max_cardinality > min(MLLIB_CATEGORIES, training.n_examples):
            return self._fit_from_counts(vectorizer, training)
        estimator = DecisionTreeRegressor(
            maxDepth=self.max_depth,
            # Numeric features are pre-binned; MLlib needs each bin and may add one for zero.
            maxBins=max(self.max_bins + 1, max_cardinality),
            minInfoGain=MIN_GAIN,
            seed=SEED,
            **MLLIB_COLUMNS,
        )
        return TreeModel(vectorizer, estimator.fit(vectorizer.instances(training)))

    def _fit_from_counts(
        self, vectorizer: Vectorizer, training: TrainingSet
    ) -> TreeModel:
        blocks = pack_blocks(vectorizer.cells(training))
        all_slots = list(range(len(vectorizer.slot_sizes)))
        nodes = grow_trees(blocks, vectorizer, 1, self.max_depth, lambda _: all_slots)
        model = to_regression_tree_model(
            training.examples.spark, nodes, vectorizer.slot_sizes
        )
        # One-hot splits are now single-category splits, so scoring needs no one-hot encoding.
        return TreeModel(
            replace(vectorizer, one_hot=False), model.setFeaturesCol(VECTOR)
        )


def numeric_distributions(training: TrainingSet) -> Distributions:
    """Return the weighted numeric feature distributions used to compute bin edges."""
    weighted_df = training.examples.rows.withColumn(WEIGHT, training.weight)
    return Distributions(weighted_df, training.examples.features.numeric, WEIGHT)


class _Split(NamedTuple):
    slot: int
    threshold: float | None
    left_codes: list[int] | None


class TreeModel(Classifier):
    """A fitted decision tree. Raw scores are the per-class training weights in each row's leaf."""

    model_type = DecisionTreeRegressionModel

    def with_leaf(self, rows: DataFrame) -> DataFrame:
        """Add a ``leaf_id`` column with the node ID of each row's leaf."""
        leaf_ids = [
            node_id for node_id, split in self._structure().items() if split is None
        ]
        leaf_id_col = get(nested_literal(leaf_ids, "array<int>"), col(LEAF).cast("int"))
        return self._with_leaf_number(rows).select(
            *rows.columns, leaf_id_col.alias(LEAF)
        )

    def nodes(self, training: TrainingSet) -> DataFrame:
        """Return each node's split rule, weighted class counts and prediction.

        Columns: ``node_id, feature, threshold, left_values, n_negative, n_positive, prediction``.

        At an internal node, numeric values <= ``threshold`` or categories in ``left_values`` go to
        the left child. Counts are the summed weights of the examples that reach the node.
        """
        if self.vectorizer.one_hot:
            raise ValueError(
                "Rules are listed by feature, so they need a tree on category codes"
            )
        examples = training.examples
        is_positive = col(examples.label) == 1
        grouped_by_leaf = self.with_leaf(examples.rows).groupBy(LEAF)
        leaf_weights_df = grouped_by_leaf.agg(
            F.sum(when(~is_positive, training.weight).otherwise(0)).alias("n_negative"),
            F.sum(when(is_positive, training.weight).otherwise(0)).alias("n_positive"),
        )
        node_weights_df = (
            leaf_weights_df.selectExpr(
                "*", f"explode(sequence(0, {node_depth_sql(LEAF)})) AS steps_up"
            )
            .groupBy(expr(f"shiftright({LEAF}, steps_up) AS node_id"))
            .agg(
                F.sum("n_negative").alias("n_negative"),
                F.sum("n_positive").alias("n_positive"),
            )
        )
        nodes_df = self._rules().join(node_weights_df, "node_id")
        return nodes_df.selectExpr("*", "int(n_positive > n_negative) AS prediction")

    def _predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        features_df = self.vectorizer.transform(rows)
        return self.model.transform(features_df, {self.model.predictionCol: output_col})

    def _predict_raw(self, rows: DataFrame, output_col: str) -> DataFrame:
        leaf_weights_df = leaf_weights(rows.sparkSession, self.model).toDF(
            LEAF, output_col
        )
        return left_join(self._with_leaf_number(rows), leaf_weights_df, [LEAF])

    def _with_leaf_number(self, rows: DataFrame) -> DataFrame:
        param_map = {self.model.predictionCol: "", self.model.leafCol: LEAF}
        return self.model.transform(self.vectorizer.transform(rows), param_map)

    def _rules(self) -> DataFrame:
        """Return ``node_id, feature, threshold, left_values``, decoding bins and category codes."""
        codes_df = self.vectorizer.codes.table
        rules_df = local_table(
            codes_df.sparkSession,
            [
                (node_id, *self._describe(split))
                for node_id, split in self._structure().items()
            ],
            "node_id int, column_name string, threshold double, left_codes array<int>",
        )
        # The null category has no lookup entry; the struct stops collect_list from dropping it.
        values_sql = "sort_array(collect_list(struct(code, value))).value"
        return (
            rules_df.withColumn("code", explode_outer("left_codes"))
            .join(codes_df, ["column_name", "code"], "left")
            .groupBy("node_id", col("column_name").alias("feature"), "threshold")
            .agg(expr(f"if(count(code) > 0, {values_sql}, NULL) AS left_values"))
        )

    def _describe(
        self, split: _Split | None
    ) -> tuple[str | None, float | None, list[int] | None]:
        if split is None:
            return None, None, None
        feature = self.vectorizer.features.names[split.slot]
        cuts = self.vectorizer.cuts.get(feature)
        threshold = cuts[int(split.threshold) - 1] if cuts else split.threshold
        return feature, threshold, split.left_codes

    def _structure(self) -> dict[int, _Split | None]:
        """Map node IDs to splits (None for leaves) in pre-order, matching MLlib's leaf numbering.

        Parses ``toDebugString``, the only public PySpark API that exposes a tree's nodes.
        """
        nodes: dict[int, _Split | None] = {}
        stack = [1]
        for line in map(str.strip, self.model.toDebugString.splitlines()):
            if line.startswith("Predict:"):
                nodes[stack.pop()] = None
            elif match := _SPLIT_LINE.fullmatch(line):
                slot, threshold, codes = match.groups()
                node_id = stack.pop()
                if codes is None:
                    nodes[node_id] = _Split(int(slot), float(threshold), None)
                else:
                    nodes[node_id] = _Split(
                        int(slot), None, [int(float(c)) for c in codes.split(",")]
                    )
                stack += [2 * node_id + 1, 2 * node_id]
        if stack or len(nodes) != self.model.numNodes:
            raise RuntimeError(
                "This version of Spark prints its trees in an unknown form"
            )
        return nodes


def node_depth_sql(node: str) -> str:
    """Return a SQL expression for a node's depth, where the root has depth 0."""
    return f"(length(bin({node})) - 1)"
