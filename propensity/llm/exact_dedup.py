"""Exact deduplication by a tree-merge of sorted digest runs.

Each input partition sorts its text digests into runs. In every round, the runs of ``fan_in``
adjacent partitions are merged, as in a binomial tree reduction, into one run with a single entry
per text. A merge therefore sees at most ``fan_in`` entries for a text, however many duplicates it
has. Digests are hash-partitioned into slices, each with its own merge tree, which keeps every run
near ``RUN_LENGTH`` entries at any corpus size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from propensity.llm.survivors import unique_row_id, filter_kept_documents, text_hash
from propensity.llm.text import (
    WHITE_SPACE,
    let,
    index_range,
    text_or_empty,
    remove_chars,
)
from propensity.operators.joins import left_join
from propensity.sources.storage import checkpoint_reliably

RUN_LENGTH = 256


def group_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", fan_in: int = 16
) -> DataFrame:
    """Group texts that are identical apart from whitespace, and flag one row per group to keep.

    The kept row has the most code points, with ties broken by smallest key. Returns one row per
    input row: the key, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text with
    whitespace removed) and ``text_hash``. Other input columns are ignored.

    To guard against hash collisions, equal SHA-256 digests are merged only if the lengths and a
    second, independent hash also match. Finally, the full texts in each group are compared, and
    any mismatch raises an error.

    Null and empty texts form one group. Null keys rank last. Duplicate rows each count towards the
    group size, and at most one is kept. Empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of at least 2")
    digests = checkpoint_reliably(
        docs.select(
            spark_partition_id().alias("holder"),
            let(_normalise_text(text), _digest).alias("digest"),
            struct(
                (-length(text_or_empty(text))).alias("brevity"),
                unique_row_id(key, text).alias("doc"),
            ).alias("rank"),
        )
    )
    duplicate_digests = (
        _tree_merge_digests(digests, fan_in).select(inline("run")).where("n > 1")
    )
    best_rank = coalesce("best", "rank")
    groups = checkpoint_reliably(
        left_join(digests, duplicate_digests, ["digest"]).select(
            col("rank.doc.key").alias(key),
            best_rank["doc"]["key"].alias("keep_id"),
            coalesce("n", lit(1)).alias("group_size"),
            (best_rank["doc"]["row"] == col("rank.doc.row")).alias("kept"),
            lower(F.hex(substring("digest", 1, 32))).alias("text_sha256"),
            col("rank.doc.text_hash"),
            best_rank["doc"]["row"].alias("_group"),
        )
    )
    _verify_texts(docs, groups, key, text)
    return groups.drop("_group")


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows kept by :func:`group_exact_duplicates`, with all their columns."""
    return filter_kept_documents(
        docs, group_exact_duplicates(docs, key, text), key, text
    )


def _normalise_text(text: str) -> Column:
    return remove_chars(text_or_empty(text), WHITE_SPACE)


def _sha256(normalised: Column) -> Column:
    return unhex(sha2(normalised, 256))


def _digest(normalised: Column) -> Column:
    """Return the SHA-256 followed by the byte length and xxHash64, to guard against collisions."""
    checksum = format_string(
        "%08x%016x", octet_length(normalised), xxhash64(normalised)
    )
    return concat(_sha256(normalised), unhex(checksum))


def _tree_merge_digests(digests: DataFrame, fan_in: int) -> DataFrame:
    """Return one ``run`` per slice: a sorted array of ``digest``, ``best`` rank and count ``n``."""
    n_rows, max_partition_id = digests.agg(count("*"), F.max("holder")).first()
    n_slices = max(1, math.ceil(n_rows / RUN_LENGTH))
    entries = digests.groupBy("holder", "digest").agg(
        F.min("rank").alias("best"), count("*").alias("n")
    )
    runs = entries.groupBy(
        pmod(xxhash64("digest"), n_slices).alias("slice"), "holder"
    ).agg(sort_array(collect_list(struct("digest", "best", "n"))).alias("run"))
    while max_partition_id:
        runs = runs.groupBy("slice", expr(f"holder DIV {fan_in}").alias("holder")).agg(
            let(sort_array(flatten(collect_list("run"))), _merge_equal_digests).alias(
                "run"
            )
        )
        max_partition_id //= fan_in
    return runs


def _merge_equal_digests(run: Column) -> Column:
    """Keep the first (best-ranked) entry for each digest in a sorted run, and sum the counts."""

    def merge(start: Column, end: Column) -> Column:
        entries = F.slice(run, start + 1, end - start)
        total = aggregate(
            entries, lit(0).cast("long"), lambda acc, entry: acc + entry["n"]
        )
        return run[start].withField("n", total)

    def is_boundary(i: Column) -> Column:
        return ~get(run, i)["digest"].eqNullSafe(get(run, i - 1)["digest"])

    return let(
        F.filter(index_range(size(run) + 1), is_boundary),
        lambda bounds: transform(
            index_range(size(bounds) - 1), lambda i: merge(bounds[i], bounds[i + 1])
        ),
    )


def _verify_texts(docs: DataFrame, groups: DataFrame, key: str, text: str) -> None:
    """Raise if the texts in a group differ. Each task deduplicates its texts before the shuffle."""
    members = (
        groups.where("group_size > 1").select(key, "text_hash", "_group").distinct()
    )
    texts = docs.select(
        key, text_hash(text).alias("text_hash"), col(text).alias("_text")
    )
    distinct_texts = (
        left_join(texts, members, [key, "text_hash"])
        .where("_group IS NOT NULL")
        .select("_group", _normalise_text("_text").alias("_text"))
        .distinct()
    )
    if not distinct_texts.groupBy("_group").count().where("count > 1").isEmpty():
        raise RuntimeError(
            "Different texts have the same digest and would be taken for copies"
        )
