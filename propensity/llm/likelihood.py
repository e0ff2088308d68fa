"""Score texts with count-based language models of any size.

A model assigns each token a log probability, and a text's score is their sum. The most frequent
tokens, up to ``FREQUENT_BYTES``, are broadcast and scored map-side. The remaining tokens are
joined to the model's tables. This avoids pruning the model and keeps hot keys out of the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from propensity.functions.literals import unique_column_name
from propensity.llm.batches import to_list_array, map_chunks, iter_chunks
from propensity.llm.text import text_or_empty
from propensity.operators.joins import left_join
from propensity.sources.storage import checkpoint_reliably

FREQUENT_BYTES = 16 * 1024 * 1024

Tokenize = Callable[[pa.Array], pa.ListArray]


class TokenModel(Protocol):
    """The model interface required by :func:`with_likelihoods`."""

    def tokenizer(self) -> Tokenize:
        """Return a function that maps each text to a non-empty list of tokens."""

    def seen(self) -> DataFrame:
        """Return ``token``, its count ``n`` and ``log10_prob`` for each token seen in training."""

    def look_up(self, tokens: DataFrame) -> DataFrame:
        """Return the :meth:`seen` columns for distinct ``token`` values; ``n`` is 0 if unseen."""


def count_tokens(
    docs: DataFrame, text: str, tokenize: Tokenize, token_type: str
) -> DataFrame:
    """Return each ``token`` and its count ``n``. Only map-side partial counts are shuffled."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks(batch.column(0)):
                counts = pc.value_counts(tokenize(texts).flatten())
                yield pa.record_batch(counts.flatten(), names=["token", "n"])

    partial_counts = docs.select(text_or_empty(text)).mapInArrow(
        count_partition, f"token {token_type}, n long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def with_likelihoods(
    docs: DataFrame, models: Mapping[str, TokenModel], text: str = "text"
) -> DataFrame:
    """Replace the text with one struct per model: ``n_tokens``, ``n_known`` and ``log10_prob``.

    Each struct is named after its model. All models share a single pass over the full texts. Null
    text is treated as empty, and empty text is scored on its end token only. Rows are scored
    independently, so keys may be null or duplicated. Empty input produces empty output.
    """
    row_id_col, rare_totals_col = (
        unique_column_name(base_name, [*docs.columns, *models])
        for base_name in ("row", "rest")
    )
    frequent_scores = {
        name: _score_frequent_tokens(text_or_empty(text), model)
        for name, model in models.items()
    }
    docs_with_ids = docs.withColumns(
        frequent_scores | {row_id_col: monotonically_increasing_id()}
    )
    scored = partially_scored = checkpoint_reliably(docs_with_ids.drop(text))
    for name, model in models.items():
        rare_tokens = partially_scored.select(
            row_id_col, explode(col(name)["rare"]).alias("token")
        )
        rare_token_probs = left_join(
            rare_tokens,
            model.look_up(rare_tokens.select("token").distinct()),
            ["token"],
        )
        rare_totals = struct(
            count_if(col("n") == 0).alias("n"), F.sum("log10_prob").alias("sum")
        )
        frequent_score = col(name)
        rare_score = col(rare_totals_col)
        total_score = struct(
            frequent_score["n_tokens"].alias("n_tokens"),
            (frequent_score["n_tokens"] - zeroifnull(rare_score["n"])).alias("n_known"),
            (frequent_score["log10_prob"] + zeroifnull(rare_score["sum"])).alias(
                "log10_prob"
            ),
        )
        scored = scored.join(
            rare_token_probs.groupBy(row_id_col).agg(
                rare_totals.alias(rare_totals_col)
            ),
            row_id_col,
            "left",
        )
        scored = scored.withColumn(name, total_score).drop(rare_totals_col)
    return scored.drop(row_id_col)


def _collect_frequent_tokens(vocab: DataFrame) -> pa.Table:
    """Collect tokens whose count meets a power-of-two cutoff chosen to fit ``FREQUENT_BYTES``."""
    is_variable_width = vocab.schema["token"].dataType.typeName() in (
        "string",
        "binary",
    )
    row_bytes = lit(16) + (octet_length("token") if is_variable_width else 0)
    count_bucket = floor(log2("n"))
    min_bucket, total_bytes = float("inf"), 0
    for bucket, n_bytes in sorted(
        vocab.groupBy(count_bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        if (total_bytes := total_bytes + n_bytes) > FREQUENT_BYTES:
            break
        min_bucket = bucket
    return (
        vocab.where(count_bucket >= min_bucket).select("token", "log10_prob").toArrow()
    )


def _score_frequent_tokens(text: Column, model: TokenModel) -> Column:
    """Return a text's token count, summed frequent-token log probability and ``rare`` tokens."""
    vocab, tokenize = model.seen(), model.tokenizer()
    frequent_broadcast = vocab.sparkSession.sparkContext.broadcast(
        _collect_frequent_tokens(vocab).combine_chunks()
    )

    def score_batch(texts: pa.Array) -> pa.StructArray:
        token_lists = tokenize(texts)
        lookup = frequent_broadcast.value
        tokens = token_lists.flatten()
        text_offsets = token_lists.offsets.to_numpy()
        lookup_indices = pc.index_in(tokens, lookup["token"]).fill_null(-1).to_numpy()
        log_probs = np.append(lookup["log10_prob"].to_numpy(), 0.0)[lookup_indices]
        rare_indices = np.flatnonzero(lookup_indices < 0)
        columns = {
            "n_tokens": np.diff(text_offsets),
            "log10_prob": np.add.reduceat(log_probs, text_offsets[:-1]),
            "rare": to_list_array(
                tokens.take(rare_indices), rare_indices.searchsorted(text_offsets)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    token_type = vocab.schema["token"].dataType.simpleString()
    return map_chunks(
        text, score_batch, f"n_tokens long, log10_prob double, rare array<{token_type}>"
    )
