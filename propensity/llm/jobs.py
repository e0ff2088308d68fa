"""Corpus jobs, each of which applies one operator to a full table and returns per-row results.

The input tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    transform,
)

from propensity.llm.chat_layouts import normalize_turns
from propensity.llm.chat_template import ChatTemplate
from propensity.llm.compression_quality import CompressionClassifier
from propensity.llm.exact_dedup import group_exact_duplicates
from propensity.llm.labels import is_held_out, labelled_sample
from propensity.llm.likelihood import with_likelihoods
from propensity.llm.mixing import SourceMix
from propensity.llm.pieces import PieceTokenizer
from propensity.llm.ppm import PpmModel
from propensity.llm.quality_rules import QualityRules
from propensity.llm.simhash import group_near_duplicates
from propensity.llm.text import text_or_empty, word_count
from propensity.llm.toxicity import ToxicityModel
from propensity.llm.unigram import UnigramModel
from propensity.sources.storage import checkpoint_reliably
from propensity.sources.tables import read_table

MIX_WEIGHTS = (3, 1, 2)
MIX_TOTAL = 1.5
MIX_MAX_REPEATS = 2.0
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.5
# One in N documents is held out from training and used for evaluation.
CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 5, 10
# Limits on the number of labelled documents used to train each classifier.
QUALITY_EXAMPLES = 20_000
TOXICITY_EXAMPLES = 50_000


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    size = word_count(text_or_empty("text")).alias("size")
    doc_sizes = checkpoint_reliably(
        _read_documents(spark, data_dir).select("doc_id", "source", size)
    )
    mix_plan = fit_mix(doc_sizes, col("size")).with_copies(doc_sizes)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = _read_documents(spark, data_dir)
    groups = group_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a compression classifier."""
    model = CompressionClassifier.fit(
        _sample_training_examples(spark, data_dir, "quality", QUALITY_EXAMPLES)
    )
    return _select_predictions(
        model.score(_read_documents(spark, data_dir)), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the terms that contribute to it."""
    scored = fit_toxicity(spark, data_dir).score(_read_documents(spark, data_dir))
    return _select_predictions(scored, TOXICITY_THRESHOLD, "toxic_terms")


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return tokenize_documents(_read_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return group_exact_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a PPM byte model and a word unigram baseline.

    Both models lowercase A-Z and are trained on all documents that are not held out.
    """
    held_out = is_held_out(col("doc_id"), LANGUAGE_MODEL_FOLDS).alias("held_out")
    docs = _read_documents(spark, data_dir).select("doc_id", held_out, "text")
    train_docs = docs.where("NOT held_out")
    unigram_model = UnigramModel.fit(train_docs)
    models = {
        "words": unigram_model,
        "bytes": PpmModel.fit(train_docs, lower_case=True),
    }
    return with_likelihoods(docs, models).select(
        "doc_id",
        "held_out",
        "words.n_tokens",
        "words.n_known",
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        col("words.log10_prob").alias("base_score"),
        col("bytes.log10_prob").alias("score"),
        expr("-bytes.log10_prob / log10(2) / bytes.n_tokens AS bits_per_byte"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying metrics."""
    evaluated = QualityRules().apply(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    removed_counts = [
        col("lines_removed")[reason].cast("long").alias(f"n_{reason}_lines")
        for reason in evaluated.schema["lines_removed"].dataType.names
    ]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "lost_share", *removed_counts
    )


def chat_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the re-parsed turns and the text selected by the loss mask.

    The digests are used to verify that formatting is lossless. The formatted text and its loss
    spans are returned as the last columns.
    """
    turns = conversations.select("conv_id", "turn", "role", "text")
    output = template.format(normalize_turns(turns, "conv_id", order="turn"), "conv_id")
    formatted = col("formatted")
    loss_text = array_join(template.masked_texts(formatted, col("loss_spans")), "")
    parsed = output.withColumns(
        {"turns": template.parse(formatted), "trained": loss_text}
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        formatted,
        "loss_spans",
    )


def fit_mix(docs: DataFrame, size: Column) -> SourceMix:
    """Fit the training source mix on the given documents."""
    return SourceMix.fit(docs, size, MIX_WEIGHTS, MIX_TOTAL, MIX_MAX_REPEATS)


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on labelled documents that are not held out."""
    return ToxicityModel.fit(
        _sample_training_examples(spark, data_dir, "toxic", TOXICITY_EXAMPLES)
    )


def tokenize_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize rows into ``doc_id``, ``source``, ``token_ids``, ``n_tokens`` and ``round_trip``."""
    encoded = PieceTokenizer.load(model_path).tokenize(
        docs.select("doc_id", "source", "text")
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "source", "token_ids", n_tokens, "round_trip")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _sample_training_examples(
    spark: SparkSession, data_dir: str, label: str, max_rows: int
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    train_labels = labels.where(~is_held_out(col("doc_id"), CLASSIFIER_FOLDS))
    return labelled_sample(
        _read_documents(spark, data_dir), train_labels, label, max_rows
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    held_out = is_held_out(col("doc_id"), CLASSIFIER_FOLDS).alias("held_out")
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, *extra_cols)
