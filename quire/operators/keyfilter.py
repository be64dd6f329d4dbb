"""A bitmap of the keys that matter, small enough to send to every task.

Before rows are shuffled to meet the keys of another table, the bitmap leaves out
those that cannot match.  It has a fixed size: with very many keys it lets more
rows pass, but it never drops a row whose key is in the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2 ** 27 bits, 16 MB.
BITS = 1 << 27
#: How far the low half of a key is turned before its lowest bits give each of its places.
TURNS = (0, 11, 22)
HALF = (1 << 32) - 1


class KeyFilter:
    """Keys are 64-bit hashes.  A key has one place in the bitmap, or up to three: that
    lets fewer others pass where there are many keys."""

    def __init__(self, keys: DataFrame, column: str, places: int = 1):
        self._turns = TURNS[:places]
        half = F.col(column).bitwiseAND(HALF)
        turned = [F.shiftleft(half, t).bitwiseOR(F.shiftright(half, 32 - t)).bitwiseAND(BITS - 1) + 1 for t in self._turns]
        marked = keys.select(F.explode(F.array(*turned)).alias("place"))
        parts = marked.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
        )
        bitmap = np.zeros(BITS // 8, dtype=np.uint8)
        for part, bits in parts.toLocalIterator():  # 4 KB each, BITS in all
            bitmap[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
        self._bitmap = keys.sparkSession.sparkContext.broadcast(bitmap)

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the table; always true for those that are."""
        half, found = keys.astype(np.uint64) & np.uint64(HALF), np.ones(len(keys), dtype=bool)
        for t in self._turns:
            place = ((half << np.uint64(t)) | (half >> np.uint64(32 - t))) & np.uint64(BITS - 1)
            found &= (self._bitmap.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found

    def matches(self, key: Column) -> Column:
        """``may_have`` for a column of longs."""

        def test(keys: pd.Series) -> pd.Series:
            return pd.Series(self.may_have(keys.to_numpy(dtype=np.int64).view(np.uint64)))

        return F.pandas_udf(test, "boolean")(key)
