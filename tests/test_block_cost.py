"""Check that a block's cost per tree level does not grow with table-wide category cardinality."""

from __future__ import annotations

import tracemalloc

import numpy as np

from propensity.models.cell_blocks import SplitStep, _Block, _pack_block

N_CELLS = 5000


def make_serialized_block() -> bytes:
    """Build a block with one slot (codes 0-9) and one tree. Odd codes have label 1 and weight 7."""
    codes = np.arange(N_CELLS) % 10
    labels = codes % 2 == 1
    bootstrap_counts = np.ones((1, N_CELLS), np.uint8)
    chunk = (
        codes[None].astype(float),
        labels,
        np.where(labels, 7.0, 1.0),
        bootstrap_counts,
    )
    return _pack_block([chunk])["block"][0].as_py()


def child_node_counts(left_codes: np.ndarray) -> list[tuple]:
    step = SplitStep(0, 0, None, left_codes, (True, True))
    (batch,) = _Block(make_serialized_block(), 100).counts([[step]], [[0], [0]])
    return list(zip(*batch.drop_columns("slot").to_pydict().values(), strict=True))


def test_block_memory_does_not_scale_with_split_cardinality():
    few_codes = np.array([2.0, 5.0])
    many_codes = np.append(few_codes, np.arange(10.0, 2_000_000))
    weights = [(500, 0), (0, 3500)]
    expected = sorted(
        (code not in few_codes, code, *weights[code % 2]) for code in range(10)
    )
    assert child_node_counts(few_codes) == expected
    tracemalloc.start()
    try:
        actual, (_, peak_bytes) = (
            child_node_counts(many_codes),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert actual == expected
    assert peak_bytes < many_codes.nbytes / 10
