"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, lpad

from propensity.llm.batches import map_chunks, to_utf8_bytes
from propensity.llm.components import find_connected_components
from propensity.llm.hamming import BITS, find_hamming_edges
from propensity.llm.survivors import unique_row_id, filter_kept_documents
from propensity.llm.text import text_or_empty
from propensity.operators.joins import left_join
from propensity.sources.storage import checkpoint_reliably

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a non-null text as a long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is hashed with XXH64;
    a shorter text forms a single shingle. A bit is set if it is set in more than half the hashes,
    so a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_chunks(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: the key, ``fingerprint`` (16 hex digits), ``component_id`` (the
    group's smallest key), ``kept`` (true for one row with that key) and ``text_hash``. Other
    input columns are ignored. Fingerprints are deduplicated before comparison.

    Texts are not truncated. Null and empty texts have fingerprint zero and are matched as usual.
    Null keys sort last, duplicate rows are kept at most once, and empty input produces no rows.
    """
    fingerprint = simhash(text_or_empty(text), shingle_words).alias("fingerprint")
    doc_fingerprints = checkpoint_reliably(
        docs.select(fingerprint, unique_row_id(key, text).alias("doc"))
    )
    distinct_fingerprints = checkpoint_reliably(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"), count("*").alias("n")
        )
    )
    components = find_connected_components(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    clustered = distinct_fingerprints.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    clustered = checkpoint_reliably(
        clustered.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_docs = (
        clustered.groupBy("root")
        .agg(F.min("doc").alias("leader"), F.sum("n").alias("n"))
        .where("n > 1")
        .select("root", "leader.key", "leader.row")
    )
    canonical_lookup = left_join(clustered, canonical_docs, ["root"]).where(
        "row IS NOT NULL"
    )
    return left_join(
        doc_fingerprints,
        canonical_lookup.select("fingerprint", "key", "row"),
        ["fingerprint"],
    ).select(
        col("doc.key").alias(key),
        lower(lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        coalesce("key", "doc.key").alias("component_id"),
        (coalesce("row", "doc.row") == col("doc.row")).alias("kept"),
        col("doc.text_hash"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as kept, with all their columns."""
    groups = group_near_duplicates(docs, key, text, shingle_words, max_distance)
    return filter_kept_documents(docs, groups, key, text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(to_utf8_bytes(texts)):
        # bytes.lower() and bytes.split() only handle ASCII letters and ASCII whitespace.
        words = text.lower().split()
        shifted_words = [
            islice(words, i, None) for i in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            hash_bytes = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            bits = np.unpackbits(hash_bytes, bitorder="little").reshape(-1, BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
        fingerprint_bits[row] = 2 * bit_counts > len(hashes)
    return np.packbits(fingerprint_bits, bitorder="little").view("<i8")
