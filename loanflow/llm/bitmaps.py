"""Sets of 64-bit hashes as bitmaps of fixed size, which every task can hold.

A hash that was put in is always found. One that was not may be found too, the more often
the fuller the bitmap is, so bitmaps only rule work out and never decide a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap (a power of two): 32 MB.
BITS = 1 << 28


def bitmap(hashes: DataFrame, bits: int = BITS) -> np.ndarray:
    """The set of the values of ``hashes``, a table of one long column."""
    place = F.col("hash").bitwiseAND(F.lit(bits - 1))
    cells = (hashes.toDF("hash").select(F.shiftright(place, 6).alias("cell"),
                                        F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bit")).toArrow())  # at most bits / 64 rows
    found = np.zeros(bits // 64, np.int64)
    found[cells["cell"].to_numpy()] = cells["bit"].to_numpy()
    return found.view(np.uint64)


def contains(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` (unsigned) may be in the set."""
    place = hashes & np.uint64(len(found) * 64 - 1)
    return (found[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
