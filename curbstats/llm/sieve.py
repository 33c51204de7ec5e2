"""A bitmap of fixed size that tells which fingerprints can't be in a table.

It thins out rows before a join, which then decides. However large the table is, the bitmap has
the same size; when it fills up, more rows reach the join and results stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the bitmap: 4 MB.
BITS = 1 << 25
_BITS_A_ROW = 32768


def build(table: DataFrame, prints: Column) -> Broadcast:
    """The bitmap of a column of 64-bit fingerprints, made by Spark and sent to every executor."""
    spread = F.pmod(prints, F.lit(BITS))
    rows = (table.select(spread.alias("bit")).groupBy((F.col("bit") / _BITS_A_ROW).cast("long").alias("part"))
            .agg(F.bitmap_construct_agg(F.col("bit") % _BITS_A_ROW).alias("bits")).collect())
    bitmap = np.zeros((BITS // _BITS_A_ROW, _BITS_A_ROW // 8), np.uint8)
    for r in rows:
        bitmap[r.part] = np.frombuffer(r.bits, np.uint8)
    return table.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))


def possible(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether each fingerprint may be in the table."""
    bit = prints & np.uint64(BITS - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
