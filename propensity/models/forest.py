"""Random forests and importance-based feature selection."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, xxhash64

from propensity.functions.draws import draw_bits
from propensity.models.cell_blocks import pack_blocks
from propensity.models.cells import Cells
from propensity.models.classifier import Classifier
from propensity.models.examples import TrainingSet
from propensity.models.growing import Node, grow_trees
from propensity.models.leaf_masks import MAX_LEAVES, LeafMasks, max_leaf_count
from propensity.models.tree import numeric_distributions
from propensity.models.tree_files import to_forest_model, read_forest_nodes
from propensity.models.vectors import LABEL, VECTOR, Vectorizer
from propensity.operators.sampling import SEED
from propensity.sources.tables import local_table

# A feature is selected if its importance is strictly above this threshold.
MIN_IMPORTANCE = 0.05


@dataclass(frozen=True)
class Forest:
    """Hyperparameters of a Gini random forest. ``max_bins`` applies only to numeric features."""

    n_trees: int = 20
    max_depth: int = 5
    max_bins: int = 200
    seed: int = SEED

    def fit(self, training: TrainingSet) -> ForestModel:
        """Fit each tree on its own bootstrap sample, with a random feature subset per node.

        The result is deterministic for given data and seed, regardless of row order, partitioning
        or pre-aggregation.
        """
        cuts = numeric_distributions(training).cuts(self.max_bins)
        vectorizer = Vectorizer(training.examples.features, training.codes, cuts)
        slots = range(len(vectorizer.slot_sizes))

        def sample_slots(node: Node) -> list[int]:
            rng = random.Random(f"{self.seed} {node.tree} {node.number}")
            return rng.sample(slots, math.ceil(math.sqrt(len(slots))))

        blocks_df = self._bootstrap(vectorizer.cells(training))
        nodes = grow_trees(
            blocks_df, vectorizer, self.n_trees, self.max_depth, sample_slots
        )
        for node in nodes:
            # A tiny dataset can yield an empty bootstrap sample. That tree predicts 0.5 per class.
            if not node.negative + node.positive:
                node.negative = node.positive = 1.0
        model = to_forest_model(training.examples.spark, nodes, vectorizer.slot_sizes)
        return ForestModel(vectorizer, model.setFeaturesCol(VECTOR), nodes)

    def _bootstrap(self, cells: Cells) -> DataFrame:
        """Pack the cells into blocks, with each cell's bootstrap count for each tree."""
        random_bits = draw_bits("bootstrap", self.seed, xxhash64(cells.values, LABEL))
        return pack_blocks(cells, random_bits, self.n_trees)


@dataclass(frozen=True)
class ForestModel(Classifier):
    """A fitted random forest. Raw scores are the sums of the per-tree class probabilities.

    ``nodes`` enables batch scoring. If it is empty, or a tree has more than ``MAX_LEAVES`` leaves,
    scoring falls back to MLlib, which gives the same results row by row.
    """

    nodes: Sequence[Node] = field(default=(), repr=False, compare=False)

    model_type = RandomForestClassificationModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        loaded = super().load(spark, path)
        return cls(
            loaded.vectorizer, loaded.model, read_forest_nodes(spark, f"{path}/model")
        )

    def importances(self, threshold: float = MIN_IMPORTANCE) -> FeatureImportances:
        """Return each feature's normalised impurity decrease, averaged over the trees."""
        scores = self.model.featureImportances.toArray().tolist()
        by_feature = dict(zip(self.vectorizer.features.names, scores, strict=True))
        return FeatureImportances(by_feature, threshold)

    def _predict(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df = self._predict_raw(df, output_col)
        return scored_df.withColumn(
            output_col, self.class_probabilities(col(output_col))[1]
        )

    def _predict_raw(self, df: DataFrame, output_col: str) -> DataFrame:
        if not self.nodes or max_leaf_count(self.nodes) > MAX_LEAVES:
            return self._row_by_row(df, output_col)
        encoded_df, slots = self.vectorizer.with_slots(df)
        votes = LeafMasks(self.nodes, self.vectorizer.slot_sizes).votes(
            [*slots.values()]
        )
        raw_scores = array(col(output_col)["negative"], col(output_col)["positive"])
        return encoded_df.withColumn(output_col, votes).withColumn(
            output_col, raw_scores
        )

    def _row_by_row(self, df: DataFrame, output_col: str) -> DataFrame:
        model = self.model
        params = {
            model.rawPredictionCol: output_col,
            model.probabilityCol: "",
            model.predictionCol: "",
        }
        scored_df = model.transform(self.vectorizer.transform(df), params)
        return scored_df.withColumn(output_col, vector_to_array(scored_df[output_col]))


@dataclass(frozen=True)
class FeatureImportances:
    """Feature importances in slot order, with threshold-based feature selection."""

    by_feature: Mapping[str, float]
    threshold: float = MIN_IMPORTANCE

    @property
    def ranked(self) -> list[str]:
        """All features, most important first; ties keep their slot order."""
        return sorted(self.by_feature, key=lambda name: -self.by_feature[name])

    @property
    def selected(self) -> list[str]:
        """The features strictly above the threshold, most important first."""
        return [name for name in self.ranked if self.by_feature[name] > self.threshold]

    @property
    def model_inputs(self) -> list[str]:
        """The selected features, or the top feature if none qualify, as a model needs an input."""
        return self.selected or self.ranked[:1]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``feature, slot, importance, importance_rank, selected``."""
        ranked, selected = self.ranked, self.selected
        return local_table(
            spark,
            [
                (name, slot, importance, ranked.index(name) + 1, name in selected)
                for slot, (name, importance) in enumerate(self.by_feature.items())
            ],
            "feature string, slot int, importance double, importance_rank int, selected boolean",
        )
