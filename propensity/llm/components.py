"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the
edge count, and the number of steps is logarithmic in component size, even for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from propensity.operators.joins import left_join
from propensity.sources.storage import checkpoint_reliably


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` must have two non-null node columns. Edge direction, duplicate edges and
    self-loops do not affect the result.
    """
    cols = input_edges.columns
    edges = input_edges.select(
        greatest(*cols).alias("node"), least(*cols).alias("root")
    )
    edges = checkpoint_reliably(edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_reliably(
            _small_star(checkpoint_reliably(_large_star(edges))).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_greater", "end")
    )
    is_unconverged = (F.max("is_greater") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end").agg(is_unconverged.alias("open")).where("open").count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = left_join(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        left_join(edges, min_neighbours, ["node"])
        .select(child, "least")
        .toDF("node", "root")
    )
