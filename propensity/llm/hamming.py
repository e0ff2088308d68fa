"""Similarity join of 64-bit fingerprints within a given Hamming radius.

If the bits are split into ``radius + 1`` bands, two fingerprints within the radius must match on
at least one band (pigeonhole principle). Fingerprints are therefore bucketed by band value and
compared only within a bucket. Oversized buckets are split recursively on their varying bits,
which bounds the bucket size per task without losing any edges. Comparisons within a bucket are
bit-sliced, computing 64 distances per machine word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    transform,
    xxhash64,
)

from propensity.operators.joins import left_join
from propensity.sources.storage import checkpoint_reliably

BITS = 64
MAX_BUCKET = 4096

_LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_PLANES_PER_CHECK = 8


def find_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``radius``.

    The ``fingerprint`` column must contain distinct longs. Each bucket emits a spanning forest of
    its close pairs, so even a dense bucket produces fewer edges than it has members.
    """
    if not 0 <= radius < MAX_BUCKET.bit_length():
        raise ValueError(
            f"The radius must lie between 0 and {MAX_BUCKET.bit_length() - 1}"
        )
    bucketed = (
        _assign_buckets(fingerprints, radius)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return bucketed.mapInArrow(
        partial(_link_buckets, radius=radius), "one long, other long"
    )


def _assign_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so that every close pair shares a ``bucket``."""
    initial_bands = fingerprints.sparkSession.range(1).select(
        _split_mask(lit(-1).cast("long"), radius)
    )
    pending = fingerprints.withColumns(
        {"bucket": lit(0), "parts": lit(initial_bands.first()[0])}
    )
    finalized = []
    while True:
        band_value = col("fingerprint").bitwiseAND(col("part"))
        bucketed = pending.withColumn("part", explode("parts")).select(
            xxhash64("bucket", "part", band_value).alias("bucket"), "fingerprint"
        )
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized_buckets = checkpoint_reliably(
            bucketed.groupBy("bucket")
            .agg(count("*").alias("n"), varying_bits.alias("varying"))
            .where(col("n") > MAX_BUCKET)
            .select("bucket", _split_mask(col("varying"), radius).alias("parts"))
        )
        if oversized_buckets.count() == 0:
            return reduce(DataFrame.union, finalized, bucketed)
        with_bands = checkpoint_reliably(
            left_join(bucketed, oversized_buckets, ["bucket"])
        )
        finalized.append(with_bands.where("parts IS NULL").drop("parts"))
        pending = with_bands.where("parts IS NOT NULL")


def _split_mask(mask: Column, radius: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``radius + 1`` band masks."""
    single_bits = expr(f"transform(sequence(0, {BITS - 1}), i -> shiftleft(1L, i))")
    set_bits = F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_band_mask(band_index: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % (radius + 1) == band_index)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(radius)), build_band_mask)


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for buckets, fingerprints in _align_batches_to_buckets(batches):
        roots = np.arange(len(buckets))
        bucket_ends = np.searchsorted(buckets, buckets, side="right")
        for left, right in find_close_pairs(
            fingerprints.view(np.uint64), bucket_ends, radius
        ):
            roots = _union_sets(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
        )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Rebatch sorted input, buffering the trailing bucket so that no bucket spans two batches."""
    buffered = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        complete, buffered = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield buffered


def find_close_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < bucket_ends[i]`` within the Hamming radius."""
    planes = _to_bit_planes(fingerprints)
    queries = np.flatnonzero(np.arange(len(bucket_ends)) + 1 < bucket_ends)
    blocks = (queries + 1) // _LANES
    while len(queries):
        offsets = blocks * _LANES
        lane_masks = _lane_mask_from(queries + 1 - offsets) & ~_lane_mask_from(
            bucket_ends[queries] - offsets
        )
        rows, lanes = _find_close_lanes(
            fingerprints[queries], planes, blocks, lane_masks, radius
        )
        yield queries[rows], offsets[rows] + lanes
        has_next_block = offsets + _LANES < bucket_ends[queries]
        queries = queries[has_next_block]
        blocks = blocks[has_next_block] + 1


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: word ``[p, b]`` holds bit ``p`` of block ``b``'s 64 fingerprints."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    by_plane = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(by_plane, axis=1, bitorder="little").view("<u8")


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    shift = np.clip(start_lane, 0, _LANES - 1).astype(np.uint64)
    return np.where(start_lane < _LANES, _ALL_LANES << shift, np.uint64(0))


def _find_close_lanes(
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, lane) indices of the candidates within ``radius`` of each query.

    ``lane_masks`` selects the candidate lanes in each query's block. Each lane counts differing
    bits in a bit-sliced counter, biased so that it overflows once the distance exceeds the radius.
    """
    rows = np.arange(len(queries))
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counter = [
        np.full(len(rows), _ALL_LANES * (bias >> i & 1)) for i in range(counter_width)
    ]
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[p, blocks] ^ ((queries >> p) & 1) * _ALL_LANES
            for p in (plane, plane + 1)
        )
        # A carry-save adder sums both planes at once, leaving a single carry to propagate.
        half_sum = diff_a ^ diff_b
        carry, counter[0] = (diff_a & diff_b) | (counter[0] & half_sum), counter[
            0
        ] ^ half_sum
        for i in range(1, counter_width):
            carry, counter[i] = counter[i] & carry, counter[i] ^ carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            # Prune blocks in which every lane already exceeds the radius.
            active = np.flatnonzero(lane_masks)
            rows, queries, blocks, lane_masks = (
                rows[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counter = [bit_slice[active] for bit_slice in counter]
            if not len(rows):
                break
    match_indices, lanes = np.nonzero(_unpack_bits(lane_masks))
    return rows[match_indices], lanes


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply union-find to each pair; ``roots`` maps each element to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
