"""Array block storage for tree training cells, with per-block histogram aggregation.

Each forest level counts every cell once per tree and candidate feature. A groupBy would need about
50 rows per cell, whereas a block emits only one row per node, feature and value.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from propensity.functions.draws import indexed_uniform_draws, poisson_draw_matrix
from propensity.models.cells import Cells
from propensity.models.examples import N_ROWS
from propensity.models.vectors import LABEL, WEIGHT
from propensity.sources.storage import checkpoint_reliably

CELLS_PER_BLOCK = 130_000

# A histogram task loads one block at a time and pre-aggregates its counts before the shuffle.
CELLS_PER_TASK = 1_500_000

_COUNT_SCHEMA = "node int, slot int, value double, negative double, positive double"


class SplitStep(NamedTuple):
    """The split of the node at index ``parent`` in its level, and which children keep growing.

    ``left_codes`` is sorted in ascending order.
    """

    parent: int
    slot: int
    threshold: float | None
    left_codes: np.ndarray
    grows_on: tuple[bool, bool]


def pack_blocks(
    cells: Cells, random_bits: Column | None = None, n_trees: int = 1
) -> DataFrame:
    """Pack and checkpoint :meth:`Vectorizer.cells` as one row per block.

    A cell's ``random_bits`` determine its bootstrap sample count in each of the ``n_trees`` trees.
    If omitted, there is a single tree that uses each row once.
    """
    block_size = CELLS_PER_BLOCK
    fields = cells.fields
    use_bootstrap = random_bits is not None

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in filter(len, batches):
            values = np.stack([field.read(batch) for field in fields])
            label, n_rows, weight = (
                batch[name].to_numpy() for name in (LABEL, N_ROWS, WEIGHT)
            )
            sample_counts = n_rows[None]
            if use_bootstrap:
                sample_counts = poisson_draw_matrix(
                    n_rows, indexed_uniform_draws(batch["bits"].to_numpy(), n_trees)
                )
            buffer.append(
                (values, label == 1, weight / n_rows, _downcast_counts(sample_counts))
            )
            n_buffered += len(batch)
            if n_buffered >= block_size:
                yield _pack_block(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield _pack_block(buffer)

    df = cells.rows.withColumn("bits", random_bits) if use_bootstrap else cells.rows
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(cells.max_cells / CELLS_PER_TASK / n_cores)
    return checkpoint_reliably(df.mapInArrow(pack_partition, "block binary")).coalesce(
        n_tasks
    )


def compute_level_histograms(
    blocks: DataFrame,
    levels: Sequence[Sequence[SplitStep]],
    slots: Sequence[Sequence[int]],
    max_dense_values: int,
) -> DataFrame:
    """Sum each block's ``negative`` and ``positive`` weights by ``node``, ``slot`` and ``value``.

    Nodes are reached by applying the splits in ``levels`` from the roots, and each aggregates its
    own ``slots``. If a block has at most ``max_dense_values`` distinct values in a slot, nodes use
    dense masks and counters over all of them. Otherwise each node first finds the values present
    in its own cells.
    """

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized in batch["block"]:
                yield from _Block(serialized.as_py(), max_dense_values).counts(
                    levels, slots
                )

    return blocks.mapInArrow(compute_histograms, _COUNT_SCHEMA)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _pack_block(parts: Sequence[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Serialize one block, dictionary-encoding each slot against its sorted distinct values."""
    values, label, row_weight, sample_counts = map(np.hstack, zip(*parts, strict=True))
    arrays = [label, row_weight, sample_counts]
    for slot_values in values:
        encoded = pa.array(slot_values).dictionary_encode()
        distinct, indices = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        arrays += [distinct, _downcast_counts(indices).take(encoded.indices.to_numpy())]
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return pa.record_batch({"block": [buffer.getvalue()]})


def _index_steps_by_parent(
    steps: Sequence[SplitStep],
) -> dict[int, tuple[SplitStep, int]]:
    """Map each parent to its split step and the index of its first child in the next level."""
    child_offsets = accumulate((sum(step.grows_on) for step in steps), initial=0)
    return {
        step.parent: (step, offset)
        for step, offset in zip(steps, child_offsets, strict=False)
    }


class _Block:
    """A deserialized block. A cell's key in each slot is ``2 * value_index + label``."""

    def __init__(self, serialized: bytes, max_dense_values: int):
        label, self.row_weight, self.times, *slot_arrays = np.load(
            io.BytesIO(serialized)
        ).values()
        self.values = slot_arrays[::2]
        self.keys = [
            _downcast_counts(2 * indices.astype(np.uint32) + label)
            for indices in slot_arrays[1::2]
        ]
        self.max_masked = max_dense_values

    def counts(
        self, levels: Sequence[Sequence[SplitStep]], slots: Sequence[Sequence[int]]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one batch per tree with per-class weight sums for the values in each node."""
        routes = list(map(_index_steps_by_parent, levels))
        for tree, sample_counts in enumerate(self.times):
            cell_weights = self.row_weight * sample_counts
            histograms = []
            for node, cells in self._members(
                routes, tree, np.flatnonzero(sample_counts > 0)
            ):
                weights = cell_weights.take(cells)
                for slot in slots[node]:
                    values, keys = self._values_in(slot, cells)
                    histograms.append(
                        (
                            node,
                            slot,
                            values,
                            np.bincount(keys, weights, 2 * len(values)),
                        )
                    )
            if histograms:
                yield _histograms_to_batch(histograms)

    def _members(
        self,
        routes: Sequence[dict[int, tuple[SplitStep, int]]],
        root: int,
        cells: np.ndarray,
    ) -> list[tuple[int, np.ndarray]]:
        """Route cells through all levels; return each non-empty frontier node's index and cells."""
        nodes = [(root, cells)]
        for level_routes in routes:
            parents, nodes = nodes, []
            for parent, cells in parents:
                if parent in level_routes and len(cells):
                    step, child_offset = level_routes[parent]
                    goes_left = self._goes_left(step, cells)
                    child_masks = compress((goes_left, ~goes_left), step.grows_on)
                    nodes += enumerate(map(cells.compress, child_masks), child_offset)
        return [(node, cells) for node, cells in nodes if len(cells)]

    def _goes_left(self, step: SplitStep, cells: np.ndarray) -> np.ndarray:
        values, keys = self._values_in(step.slot, cells)
        if step.threshold is None:
            # Free-text cardinality grows with the number of blocks, so avoid scanning every code.
            nearest = step.left_codes.take(
                step.left_codes.searchsorted(values), mode="clip"
            )
            return (nearest == values).repeat(2).take(keys)
        return keys < 2 * int(values.searchsorted(step.threshold, "right"))

    def _values_in(self, slot: int, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = self.values[slot]
        keys = self.keys[slot].take(cells)
        if len(values) <= self.max_masked:
            return values, keys
        present_indices, inverse = np.unique(keys >> 1, return_inverse=True)
        return values.take(present_indices), 2 * inverse + (keys & 1)


def _histograms_to_batch(
    histograms: Sequence[tuple[int, int, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Flatten histograms to one row per node, slot and value, dropping zero-weight rows."""
    nodes, slots, values, sums = zip(*histograms, strict=True)
    sizes = list(map(len, values))
    sums = np.concatenate(sums)
    columns = {
        "node": np.array(nodes, np.int32).repeat(sizes),
        "slot": np.array(slots, np.int32).repeat(sizes),
        "value": np.concatenate(values),
        "negative": sums[::2],
        "positive": sums[1::2],
    }
    has_weight = sums[::2] + sums[1::2] > 0
    return pa.record_batch(
        {name: column[has_weight] for name, column in columns.items()}
    )
