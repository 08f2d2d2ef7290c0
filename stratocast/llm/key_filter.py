"""Fixed-size bitmaps of keys that keep rows without a partner out of a shuffle.

A bitmap says "surely not among the keys" or "maybe". It only saves work: whatever it
lets through meets the keys themselves in a join. When there are far more keys than bits,
everything passes and the results stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap, 32 MB; good for some 40 million keys.
BITS = 1 << 28

_BITS_IN_BLOCK = 32_768


def _places(key: Column, bits: int) -> list[Column]:
    """Two bits for each hash, counted from 1 as Spark's bitmap functions do."""
    return [F.pmod(key, F.lit(bits)) + 1, F.pmod(F.shiftrightunsigned(key, 32), F.lit(bits)) + 1]


def key_blocks(keys: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    """The bitmap of a column of 64-bit hashes as rows (block, bitmap) of 4 KB each."""
    bit = keys.select(F.explode(F.array(*_places(F.col(key), bits))).alias("bit"))
    placed = bit.select(F.bitmap_bucket_number("bit").alias("block"), F.bitmap_bit_position("bit").alias("place"))
    return placed.repartition("block").groupBy("block").agg(F.bitmap_construct_agg("place").alias("bitmap"))


def key_bitmap(keys: DataFrame, key: str, bits: int = BITS) -> np.ndarray:
    """The bitmap as one array of bytes, at most ``bits`` / 8 long whatever the number of keys."""
    whole = np.zeros((bits // _BITS_IN_BLOCK, _BITS_IN_BLOCK // 8), np.uint8)
    for row in key_blocks(keys, key, bits).toLocalIterator():
        whole[row["block"] - 1] = np.frombuffer(row["bitmap"], np.uint8)
    return whole.reshape(-1)


def maybe_among(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for each 64-bit hash that is surely not among the bitmap's keys."""
    bits = len(bitmap) * 8
    found = np.ones(len(keys), bool)
    for place in (keys.view(np.int64) % bits, (keys.view(np.uint64) >> np.uint64(32)).astype(np.int64) % bits):
        found &= (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
    return found


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str, bits: int = 1 << 25) -> tuple[DataFrame, DataFrame]:
    """(rows surely without a partner in ``keys``, the others), compared by one column.

    The bitmap is at most 4 MB, so it is joined as a broadcast. A null has no partner.
    """
    hashed = F.xxhash64(column)
    blocks = key_blocks(keys.select(hashed.alias("key")), "key", bits)
    maybe, temporary = F.lit(True), []
    for i, place in enumerate(_places(hashed, bits)):
        block, bitmap = f"__block_{i}", f"__bitmap_{i}"
        rows = rows.join(F.broadcast(blocks.toDF(block, bitmap)), F.bitmap_bucket_number(place) == F.col(block), "left")
        position = F.bitmap_bit_position(place)
        byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(position, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        maybe = maybe & (F.coalesce(F.getbit(byte, (position % 8).cast("int")).cast("int"), F.lit(0)) == 1)
        temporary += [block, bitmap]
    maybe = maybe & F.col(column).isNotNull()
    return rows.where(~maybe).drop(*temporary), rows.where(maybe).drop(*temporary)
