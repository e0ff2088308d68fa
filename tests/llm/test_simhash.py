"""Check SimHash groups, bit-sliced distances and connected components against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.llm import hamming, jobs
from propensity.llm.components import find_connected_components
from propensity.llm.simhash import drop_near_duplicates, simhash
from propensity.sources.tables import local_table
from tests.llm.support import (
    make_documents_df,
    assert_conflicting_columns_unchanged,
    reference_connected_components,
    reference_simhash,
    prose,
    with_conflicting_columns,
)
from tests.support import column, collect_records, read_table_records


def clustered(seed: int, size: int) -> list[int]:
    """Generate clustered, signed fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < size:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return (
        np.array(list(dict.fromkeys(fingerprints)), np.uint64).view(np.int64).tolist()
    )


def test_fingerprints_and_groups_match_brute_force(spark, corpus):
    docs = read_table_records(corpus, "documents")
    hashed = [(row["doc_id"], reference_simhash(row["text"])) for row in docs]
    roots = reference_connected_components([value for _, value in hashed], 3)
    members = defaultdict(set)
    for doc_id, value in hashed:
        members[roots[value]] |= {doc_id} - {None}
    actual = collect_records(jobs.simhash_dedup(spark, corpus))
    assert Counter(tuple(row.values())[:3] for row in actual) == Counter(
        (i, f"{value:016x}", min(members[roots[value]], default=None))
        for i, value in hashed
    )
    retained = [row for row in actual if row["kept"]]
    assert column(retained, "doc_id") == column(retained, "component_id") and len(
        retained
    ) == len(members)


def test_bit_counts_do_not_overflow_on_long_text(spark):
    docs_df = make_documents_df(spark, ["a " * 70_000, prose(1)])
    actual = docs_df.select(simhash(docs_df.text, shingle_words=5)).collect()
    assert [value % 2**64 for (value,) in actual] == [
        reference_simhash("a " * 5, 5),
        reference_simhash(prose(1), 5),
    ]


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 99), st.integers(0, 9), st.lists(st.integers(1, 150), max_size=4))
def test_bit_sliced_counters_find_exactly_the_pairs_within_radius(
    seed, radius, bucket_sizes
):
    values = np.resize(
        np.array(clustered(seed, 200)).view(np.uint64), sum(bucket_sizes)
    )
    bucket_ends = np.repeat(np.cumsum(bucket_sizes, dtype=int), bucket_sizes)
    batches = hamming.find_close_pairs(values, bucket_ends, radius)
    assert sorted(pair for left, right in batches for pair in zip(left, right)) == [
        (i, j)
        for i, end in enumerate(bucket_ends)
        for j in range(i + 1, end)
        if int(values[i] ^ values[j]).bit_count() <= radius
    ]


def test_oversized_buckets_are_split_without_losing_edges(spark, monkeypatch):
    monkeypatch.setattr(hamming, "MAX_BUCKET", 24)
    values = clustered(1, 1500)
    fingerprints_df = local_table(spark, zip(values), "fingerprint long")
    bucket_sizes = Counter(
        column(collect_records(hamming._assign_buckets(fingerprints_df, 3)), "bucket")
    )
    assert max(bucket_sizes.values()) <= 24 and bucket_sizes.total() > 4 * len(values)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        roots = dict(
            find_connected_components(
                hamming.find_hamming_edges(fingerprints_df, 3)
            ).collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {
        value: roots.get(value, value) for value in values
    } == reference_connected_components(values, 3)


@pytest.mark.usefixtures("as_if_large")
def test_chain_and_star_graphs_resolve_to_minimum_node_id(spark):
    chain = random.Random(0).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
    ]
    roots_df = find_connected_components(
        local_table(spark, edges * 2, "a long, b long")
    )
    assert sorted(roots_df.collect()) == [
        *((node, 0) for node in range(1, 12)),
        *((node, 100) for node in [*range(101, 400), 999]),
    ]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    long_text = prose(1, 3000)
    docs_df = make_documents_df(
        spark, [long_text + " end", long_text, prose(2), None, ""]
    )
    deduplicated = collect_records(
        drop_near_duplicates(with_conflicting_columns(docs_df.union(docs_df)))
    )
    assert sorted(column(deduplicated, "doc_id")) == [0, 2, 3]
    assert_conflicting_columns_unchanged(deduplicated)
