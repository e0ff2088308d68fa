"""Cells: distinct combinations of category codes, bins and label, with row counts and weights.

Codes and bins are small integers, so many are bit-packed into one column. This avoids most of the
cost of shuffling, grouping and transfer to Python workers, which scales with the column count.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, shiftleft, shiftright

_WORD_BITS = 63


class BitField(NamedTuple):
    """A feature's location: ``n_bits`` bits of a column at offset ``shift``, or the full column."""

    column: str
    shift: int = 0
    n_bits: int | None = None

    @property
    def value(self) -> Column:
        """The unpacked feature value as a double."""
        raw = col(self.column)
        if self.n_bits is not None:
            raw = shiftright(raw, self.shift).bitwiseAND(2**self.n_bits - 1)
        return raw.cast("double")

    def read(self, batch: pa.RecordBatch) -> np.ndarray:
        """Unpack the feature from an Arrow batch; the NumPy equivalent of :attr:`value`."""
        raw = batch[self.column].to_numpy()
        if self.n_bits is not None:
            raw = (raw >> self.shift) & (2**self.n_bits - 1)
        return raw.astype(float)


class Cells(NamedTuple):
    """A DataFrame of at most ``max_cells`` cells, with the bit field of each feature slot."""

    rows: DataFrame
    fields: list[BitField]
    max_cells: int

    @property
    def values(self) -> Column:
        """A cell's features, as an array in slot order."""
        return array(*[field.value for field in self.fields])


def pack_columns(
    max_values: Mapping[str, int | None],
) -> tuple[dict[str, Column], list[BitField]]:
    """Bit-pack columns, returning the packed columns and the bit field of each input.

    ``max_values`` maps each non-negative integer column to its maximum value. None marks an
    arbitrary numeric column, which is stored unpacked.
    """
    columns, fields, word_idx, shift = {}, [], 0, 0
    for name, max_value in max_values.items():
        if max_value is None:
            field = BitField(f"_number_{len(fields)}")
            columns[field.column] = col(name).cast("double")
        else:
            if shift + max_value.bit_length() > _WORD_BITS:
                word_idx, shift = word_idx + 1, 0
            field = BitField(f"_word_{word_idx}", shift, max_value.bit_length())
            bits = shiftleft(col(name).cast("bigint"), shift)
            columns[field.column] = bits.bitwiseOR(columns.get(field.column, 0))
            shift += field.n_bits
        fields.append(field)
    return columns, fields
