"""Prediction by partial matching (PPM): a pretrained byte model with escapes and exclusion.

A byte is coded in the longest context, up to ``order`` bytes, in which it was seen in training.
Each longer context seen in training incurs an escape, whose count is the number of distinct bytes
in that context (method C). The bytes of an escaped context are excluded from the next shorter
one. After the empty context, the model backs off to a uniform distribution over remaining bytes.

The trie is a table with one row per context, whose parent is the context minus its oldest byte.
A node has at most 256 children and 256 counts, which bounds group sizes when building the trie.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    log10,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from propensity.llm.batches import to_list_array, offsets, to_utf8_bytes
from propensity.llm.likelihood import Tokenize, count_tokens
from propensity.operators.joins import left_join
from propensity.sources.storage import checkpoint_reliably

ALPHABET_SIZE = 256
MAX_ORDER = 6
# This byte never occurs in UTF-8. It marks the end of a text and left-pads its initial context.
BOUNDARY = b"\xff"


@dataclass(frozen=True)
class PpmModel:
    """A PPM trie implementing ``TokenModel``. A token packs a byte and its context into a long.

    Each node has ``depth``, ``context``, per-byte ``counts``, their ``total`` including escapes,
    and ``log10_escape``.
    """

    trie: DataFrame
    order: int
    lower_case: bool

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        order: int = 4,
        lower_case: bool = False,
    ) -> PpmModel:
        """Build the trie from all byte n-grams, including duplicates. Null text counts as empty.

        ``lower_case`` lowercases ASCII letters only. Empty input produces a uniform model.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")
        tokenize = partial(_pack_byte_ngrams, order=order, lower_case=lower_case)
        ngram_counts = count_tokens(docs, text, tokenize, "long")
        edges = (
            _explode_contexts(ngram_counts, order)
            .groupBy("depth", "context", "byte")
            .sum("n")
        )
        # Every byte has a full-length context, so a parent's counts are the sum of its children's.
        sibling_window = Window.partitionBy("depth", _parent_context(), "byte")
        nodes = checkpoint_reliably(
            edges.withColumnRenamed("sum(n)", "n")
            .withColumn("n_in_parent", F.sum("n").over(sibling_window))
            .groupBy("depth", "context")
            .agg(
                map_from_entries(collect_list(struct("byte", "n"))).alias("counts"),
                (F.sum("n") + count("*")).alias("total"),
                F.sum("n_in_parent").alias("excluded"),
            )
        )
        return cls(checkpoint_reliably(_with_escape_costs(nodes)), order, lower_case)

    def tokenizer(self) -> Tokenize:
        return partial(_pack_byte_ngrams, order=self.order, lower_case=self.lower_case)

    def seen(self) -> DataFrame:
        leaves = self.trie.where(col("depth") == self.order)
        return leaves.select(
            "context", "total", explode("counts").alias("byte", "n")
        ).select(
            (col("context") * ALPHABET_SIZE + col("byte")).alias("token"),
            "n",
            log10(col("n") / col("total")).alias("log10_prob"),
        )

    def look_up(self, tokens: DataFrame) -> DataFrame:
        paths = left_join(
            _explode_contexts(tokens, self.order), self.trie, ["depth", "context"]
        )
        n = try_element_at("counts", col("byte"))
        match_log_prob = max_by(
            log10(n / col("total")), when(n.isNotNull(), col("depth"))
        )
        escape_log_prob = zeroifnull(F.sum(when(n.isNull(), col("log10_escape"))))
        return paths.groupBy("token").agg(
            zeroifnull(F.max(when(col("depth") == self.order, n))).alias("n"),
            (
                escape_log_prob
                + coalesce(match_log_prob, lit(-math.log10(ALPHABET_SIZE)))
            ).alias("log10_prob"),
        )


def _pack_byte_ngrams(texts: pa.Array, order: int, lower_case: bool) -> pa.ListArray:
    """Pack each byte and end marker into a long, with the preceding ``order`` bytes above it."""
    encoded_texts = to_utf8_bytes(pc.ascii_lower(texts) if lower_case else texts)
    padding = BOUNDARY * 7
    data = b"".join(padding + encoded + BOUNDARY for encoded in encoded_texts)
    windows = np.ndarray(max(len(data) - len(padding), 0), ">i8", data, strides=1)
    sizes = np.array([len(encoded) + 1 for encoded in encoded_texts], np.int64)
    starts = offsets(sizes + len(padding))
    windows_by_text = [
        windows[start : start + size] for start, size in zip(starts, sizes)
    ]
    ngrams = np.concatenate([np.empty(0, np.int64), *windows_by_text]) & (
        ALPHABET_SIZE ** (order + 1) - 1
    )
    return to_list_array(ngrams, offsets(sizes))


def _last_n_bytes(packed_expr: str, count_expr: str) -> Column:
    return expr(f"({packed_expr}) & (shiftleft(1L, 8 * ({count_expr})) - 1)")


def _parent_context() -> Column:
    return _last_n_bytes("context", "greatest(depth - 1, 0)")


def _explode_contexts(tokens: DataFrame, order: int) -> DataFrame:
    """Explode each token into one row per node on the path from the root to its context."""
    exploded = tokens.withColumn("depth", explode(sequence(lit(0), lit(order))))
    byte = (col("token") % ALPHABET_SIZE).cast("short")
    return exploded.withColumns(
        {"context": _last_n_bytes("token >> 8", "depth"), "byte": byte}
    )


def _with_escape_costs(nodes: DataFrame) -> DataFrame:
    """Add each node's escape log probability, adjusted for exclusion in its parent.

    A node contains every byte seen in its children, so the bytes excluded from a parent depend
    only on the escaped child. Exclusion scales all remaining probabilities by the same factor.
    """
    parents = nodes.selectExpr(
        "depth + 1 AS depth", "context AS parent", "total AS parent_total"
    )
    children = nodes.withColumn("parent", _parent_context())
    joined = children.join(parents, ["depth", "parent"], "left")
    n_distinct_bytes = F.size("counts")
    parent_total = col("parent_total")
    exclusion_factor = when(
        col("depth") > 0, parent_total / (parent_total - col("excluded"))
    ).otherwise(ALPHABET_SIZE / greatest(ALPHABET_SIZE - n_distinct_bytes, lit(1)))
    escape_log_prob = log10(n_distinct_bytes / col("total") * exclusion_factor)
    return joined.select(
        "depth", "context", "counts", "total", escape_log_prob.alias("log10_escape")
    )
