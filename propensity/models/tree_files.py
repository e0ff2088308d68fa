"""Read and write MLlib's tree persistence format, which later Spark versions should still load.

PySpark has no API to build a tree model from nodes or to read a node's weight. The saved files
allow both, since they contain a Parquet table with one row per node.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import TypeVar

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.ml.util import MLReadable
from pyspark.sql import DataFrame, SparkSession

from propensity.models.growing import Node
from propensity.sources.storage import checkpoint_reliably, scratch_folder
from propensity.sources.tables import local_table
from propensity.threads import run_concurrently

Model = TypeVar("Model", bound=MLReadable)

_NODE_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,"
    " gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"
)


def to_regression_tree_model(
    spark: SparkSession, nodes: Sequence[Node], slot_sizes: Sequence[int]
) -> DecisionTreeRegressionModel:
    """Build an MLlib regression tree that predicts each leaf's positive rate."""
    class_name = "regression.DecisionTreeRegressionModel"
    metadata = build_model_metadata(
        spark, class_name, {"impurity": "variance"}, numFeatures=len(slot_sizes)
    )
    nodes_df = local_table(
        spark, _node_rows(nodes, slot_sizes, is_gini=False), _NODE_SCHEMA
    )
    return load_mllib_model(
        spark, DecisionTreeRegressionModel, metadata, {"data": nodes_df}
    )


def to_forest_model(
    spark: SparkSession, nodes: Sequence[Node], slot_sizes: Sequence[int]
) -> RandomForestClassificationModel:
    """Build an MLlib random forest from the nodes of all its trees."""
    trees = defaultdict(list)
    for node in nodes:
        trees[node.tree].append(node)
    rows = [
        (tree_id, row)
        for tree_id in trees
        for row in _node_rows(trees[tree_id], slot_sizes, is_gini=True)
    ]
    params = {"impurity": "gini"}
    tree_metadata = build_model_metadata(
        spark, "classification.DecisionTreeClassificationModel", params
    )
    tree_rows = [(tree_id, tree_metadata, 1.0) for tree_id in trees]
    tables = {
        "data": local_table(
            spark, rows, f"treeID int, nodeData struct<{_NODE_SCHEMA}>"
        ),
        "treesMetadata": local_table(
            spark, tree_rows, "treeID int, metadata string, weights double"
        ),
    }
    sizes = {"numFeatures": len(slot_sizes), "numClasses": 2, "numTrees": len(trees)}
    class_name = "classification.RandomForestClassificationModel"
    metadata = build_model_metadata(
        spark, class_name, params | {"numTrees": len(trees)}, **sizes
    )
    return load_mllib_model(spark, RandomForestClassificationModel, metadata, tables)


def read_forest_nodes(spark: SparkSession, path: str) -> list[Node]:
    """Read the nodes of the forest saved at ``path``. Inverse of :func:`to_forest_model`."""
    rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    nodes, node_numbers = [], {}
    for row in sorted(rows, key=lambda row: (row.treeID, row.id)):
        node = Node(
            row.treeID, node_numbers.get((row.treeID, row.id), 1), *row.impurityStats
        )
        if row.leftChild >= 0:
            node_numbers[node.tree, row.leftChild] = 2 * node.number
            node_numbers[node.tree, row.rightChild] = 2 * node.number + 1
            node.slot, node.gain = row.split.featureIndex, row.gain / 2
            if row.split.numCategories > 0:
                node.left_codes = row.split.leftCategoriesOrThreshold
            else:
                (node.threshold,) = row.split.leftCategoriesOrThreshold
        nodes.append(node)
    return nodes


def leaf_weights(spark: SparkSession, model: DecisionTreeRegressionModel) -> DataFrame:
    """Return each leaf's MLlib index (``leaf``) and per-class training ``weights``."""
    with scratch_folder(spark, "tree") as path:
        model.save(path)
        leaves_df = spark.read.parquet(f"{path}/data").where("leftChild = -1")
        return checkpoint_reliably(
            leaves_df.selectExpr(
                "row_number() OVER (ORDER BY id) - 1 AS leaf",
                "array(impurityStats[0] - impurityStats[1], impurityStats[1]) AS weights",
            )
        )


def _node_rows(
    nodes: Sequence[Node], slot_sizes: Sequence[int], is_gini: bool
) -> Iterator[tuple]:
    preorder_nodes = sorted(nodes, key=lambda node: bin(node.number))
    ids = {node.number: i for i, node in enumerate(preorder_nodes)}
    scale = 2 if is_gini else 1
    for node in preorder_nodes:
        total = node.negative + node.positive
        pos_rate = node.positive / total
        if is_gini:
            prediction = float(pos_rate > 0.5)
            stats = [node.negative, node.positive]
        else:
            prediction = pos_rate
            stats = [total, node.positive, node.positive]
        base_fields = (
            ids[node.number],
            prediction,
            scale * pos_rate * (1 - pos_rate),
            stats,
            round(total),
        )
        if node.slot is None:
            yield *base_fields, -1.0, -1, -1, (-1, [], -1)
        else:
            split = (
                node.slot,
                node.left_codes or [node.threshold],
                slot_sizes[node.slot] or -1,
            )
            yield *base_fields, scale * node.gain, ids[2 * node.number], ids[
                2 * node.number + 1
            ], split


def build_model_metadata(
    spark: SparkSession, kind: str, params: dict, **sizes: int
) -> str:
    """Build the single-line JSON metadata for a model class under ``org.apache.spark.ml``."""
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.{kind}",
            "uid": kind.partition(".")[2],
            "timestamp": 0,
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
            **sizes,
        }
    )


def load_mllib_model(
    spark: SparkSession, kind: type[Model], metadata: str, tables: dict[str, DataFrame]
) -> Model:
    """Write the metadata and tables to a temporary directory and load them as an MLlib model."""
    metadata_df = local_table(spark, [(metadata,)], "value string")
    writers = {name: table.coalesce(1).write.parquet for name, table in tables.items()}
    writers["metadata"] = metadata_df.write.text
    with scratch_folder(spark, "tree") as path:
        run_concurrently(
            spark,
            {name: partial(write, f"{path}/{name}") for name, write in writers.items()},
        )
        return kind.load(path)
