"""Mix sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    when,
    zeroifnull,
)

from propensity.functions.draws import uniform_draw
from propensity.functions.literals import unique_column_name
from propensity.llm.text import index_range
from propensity.operators.joins import left_join
from propensity.operators.ordered import OrderedGroups
from propensity.sources.storage import checkpoint_reliably
from propensity.sources.tables import constant_table

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class SourceMix:
    """Per-source sampling rates. ``plan`` has ``source_size``, ``target`` and ``rate``.

    Each document gets ``floor(rate)`` copies, plus one more with probability ``rate % 1``.
    Sampling hashes the key and source, so it is deterministic across reruns and task retries, and
    rows with the same key and source (including nulls) get the same number of copies. Null is
    treated as a regular source. Sources that have size zero or are missing from the plan are
    dropped. Empty input produces empty output.
    """

    plan: DataFrame
    source: str

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        size: Column,
        weights: Weights,
        total: float = 1.0,
        max_repeats: float = 4.0,
        source: str = "source",
    ) -> SourceMix:
        """Allocate a budget of ``total`` times the corpus size across sources by weight.

        ``size`` is a document's token count; null counts as zero. ``weights`` is either a mapping
        from source to weight (default zero), or a sequence cycled over the sources in code point
        order, nulls last. Each target is capped at ``max_repeats`` times its source's size, and
        the excess is redistributed by weight to the other sources, up to their own caps.
        """
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if not weight_values or min(*weight_values, total, max_repeats) < 0:
            raise ValueError(
                "A mix needs weights, and none of its settings may be negative"
            )
        source_sizes = docs.groupBy(col(source).alias("name")).agg(
            zeroifnull(F.sum(size.cast("long"))).alias("source_size")
        )
        sources = checkpoint_reliably(_with_weights(source_sizes, weights))
        size_cap = col("source_size") * float(max_repeats)
        target = least(
            size_cap, col("weight") * _solve_size_per_weight(sources, size_cap, total)
        )
        # Use max_repeats when capped: rounding in the division could make a copy probabilistic.
        rate = when(target < size_cap, target / col("source_size")).otherwise(
            max_repeats
        )
        plan = sources.select(
            col("name").alias(source),
            "source_size",
            target.alias("target"),
            when(target > 0, rate).otherwise(0.0).alias("rate"),
        )
        return cls(plan, source)

    def with_copies(
        self, docs: DataFrame, key: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Add the plan columns and a ``copies`` count to each row, without replicating it."""
        docs_with_plan = left_join(
            docs.drop("source_size", "target", "rate"), self.plan, [self.source]
        )
        return docs_with_plan.withColumn("copies", self._copies("rate", key, seed))

    def apply(self, docs: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
        """Resample the corpus, replicating each row unchanged by its :meth:`with_copies` count."""
        rate_col = unique_column_name("rate", docs.columns)
        rates = self.plan.select(self.source, col("rate").alias(rate_col))
        copy_index = explode(index_range(self._copies(rate_col, key, seed)))
        return (
            left_join(docs, rates, [self.source])
            .withColumn(rate_col, copy_index)
            .drop(rate_col)
        )

    def _copies(self, rate_col: str, key: str, seed: int) -> Column:
        has_extra_copy = uniform_draw("mix", seed, key, self.source) < col(rate_col) % 1
        return zeroifnull(floor(rate_col) + has_extra_copy.cast("long"))


def _with_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_table = constant_table(
            source_sizes.sparkSession, weights.items(), "name string, weight double"
        )
        return left_join(source_sizes, weight_table, ["name"]).fillna(0.0, "weight")
    ordered = OrderedGroups.by_keys(
        source_sizes.withColumn("n", lit(1)), [], [asc_nulls_last("name")]
    )
    weight_index = ((col("running_n") - 1) % len(weights)).cast("int")
    weight = lit([float(value) for value in weights])[weight_index]
    return ordered.with_running_totals("n").rows.select(
        *source_sizes.columns, weight.alias("weight")
    )


def _solve_size_per_weight(sources: DataFrame, size_cap: Column, total: float) -> float:
    """Find the size per unit weight by water-filling, stopping when no more sources are capped."""
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = size_cap <= col("weight") * size_per_weight
        corpus_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, size_cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = max(
            size_per_weight, (total * corpus_size - capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped
