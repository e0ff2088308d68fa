"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the session, the previous stage's output and the input table directory. All stages
except the last return unmodified rows of ``documents``, including any extra columns.

Null and empty texts are non-toxic and count as duplicates of each other, so one is kept and has no
tokens. A null source is treated as a separate source. Repeated rows are duplicates; after mixing,
a document appears once for each time it is sampled. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.llm import jobs
from propensity.llm.exact_dedup import drop_exact_duplicates
from propensity.llm.simhash import drop_near_duplicates
from propensity.llm.text import text_or_empty, word_count
from propensity.sources.outputs import job_output
from propensity.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity lexicon on the labelled documents in ``sf_dir`` and drop toxic documents."""
    return jobs.fit_toxicity(spark, sf_dir).drop_toxic(docs, jobs.TOXICITY_THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document of each SimHash cluster."""
    return drop_near_duplicates(
        docs, shingle_words=jobs.SHINGLE_WORDS, max_distance=jobs.MAX_BIT_DISTANCE
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to approximate its target word count."""
    return jobs.fit_mix(docs, word_count(text_or_empty("text"))).apply(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row of the mix and verify that it decodes back to the original text."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_dedup", without_near_copies),
    ("mixing", mixed),
    ("sentencepiece", tokenized),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is saved under its stage name and read back."""
    docs = read_table(spark, sf_dir, "documents")
    with job_output(spark, output_dir, "corpus_pipeline") as output:
        for name, stage in STAGES:
            docs = output.write(name, stage(spark, docs, sf_dir))
    return docs
