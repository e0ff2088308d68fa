"""A word unigram model with additive smoothing, used as a baseline for other language models."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log10, zeroifnull

from propensity.llm.batches import to_list_array, offsets
from propensity.llm.likelihood import Tokenize, count_tokens
from propensity.sources.storage import checkpoint_reliably


@dataclass(frozen=True)
class UnigramModel:
    """Token counts over ASCII-lowercased words, plus one end-of-sequence (EOS) token per text.

    A token that occurs ``c`` times in ``N`` tokens, with vocabulary size ``V``, has probability
    ``(c + smoothing) / (N + smoothing * (V + 1))``.
    """

    counts: DataFrame
    n_tokens: int
    n_kinds: int
    smoothing: float

    @classmethod
    def fit(
        cls, docs: DataFrame, text_col: str = "text", smoothing: float = 0.1
    ) -> UnigramModel:
        """Count the tokens in all texts, including duplicates. Null texts are treated as empty."""
        counts = checkpoint_reliably(
            count_tokens(docs, text_col, _tokenize_with_eos, "string")
        )
        n_tokens, vocab_size = counts.agg(zeroifnull(F.sum("n")), count("*")).first()
        return cls(counts, n_tokens, vocab_size, smoothing)

    def tokenizer(self) -> Tokenize:
        return _tokenize_with_eos

    def seen(self) -> DataFrame:
        return self._with_probability(self.counts)

    def look_up(self, tokens: DataFrame) -> DataFrame:
        return self._with_probability(
            tokens.join(self.counts, "token", "left").fillna(0, "n")
        )

    def _with_probability(self, counts: DataFrame) -> DataFrame:
        total = self.n_tokens + self.smoothing * (self.n_kinds + 1)
        return counts.withColumn(
            "log10_prob", log10((col("n") + self.smoothing) / total)
        )


def _tokenize_with_eos(texts: pa.Array) -> pa.ListArray:
    """Lowercase and split on whitespace. An appended space yields an empty string used as EOS."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    token_lists = pc.ascii_split_whitespace(padded)
    tokens = token_lists.flatten()
    bounds = token_lists.offsets.to_numpy()
    keep_mask = pc.binary_length(tokens).to_numpy() > 0
    keep_mask[bounds[1:] - 1] = True
    return to_list_array(tokens.filter(keep_mask), offsets(keep_mask)[bounds])
