"""A table of 2**26 bits that says which values of a large set may be looked for.

Its size is fixed, however large the set is, so every task can have a copy. Two
values may share a bit: the table only spares work, and exact steps follow.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK_BITS = 26
SLOT_BYTES = 4096


class Marks:
    """Bits 0 to 2**26 - 1, packed small on their way to the tasks while few are set."""

    def __init__(self, table: np.ndarray):
        self.table = table

    def __getstate__(self) -> bytes:
        return zlib.compress(self.table, 1)

    def __setstate__(self, packed: bytes) -> None:
        self.table = np.frombuffer(zlib.decompress(packed), np.uint8)

    def has(self, bits: np.ndarray) -> np.ndarray:
        """Whether each bit is set."""
        return self.table[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1


def gather_marks(bits: DataFrame) -> Marks:
    """The table in which the bits of column bit are set."""
    table = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    number = F.col("bit") + 1
    slots = bits.groupBy(F.bitmap_bucket_number(number).alias("slot")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")
    )
    for slot, found in slots.toLocalIterator():
        table[(slot - 1) * SLOT_BYTES : slot * SLOT_BYTES] = np.frombuffer(found, np.uint8)
    return Marks(table)


def mark_of(value: Column) -> Column:
    """The bit that stands for a value; null has one too."""
    return F.shiftrightunsigned(F.xxhash64(value), 64 - MARK_BITS)


def may_be_among(value: Column, marks: Marks) -> Column:
    """Whether a value's bit is set: true for every marked value, and for few others."""

    def look_up(bits: pa.Array) -> pa.Array:
        return pa.array(marks.has(bits.to_numpy(zero_copy_only=False)))

    return F.arrow_udf(look_up, "boolean")(mark_of(value))
