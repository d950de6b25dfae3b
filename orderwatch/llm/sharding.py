"""Reproducible shuffled shards by a Feistel permutation of global row numbers.

Rows are numbered from 0 in an order fixed by their ids.  A keyed permutation of the
numbers gives each row its place; the place modulo the shard count is the shard and
the quotient is the slot.  Any row's shard and slot can be computed from its number,
and the number from them, without reading the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Row numbers are counted within this many ranges of a hash of the id.
RANGES = 4096
ROUNDS = 6


def _round(half: np.ndarray, key: int) -> np.ndarray:
    x = (half + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(numbers: np.ndarray, total: int, seed: int, inverse: bool = False) -> np.ndarray:
    """A permutation of ``0 .. total - 1`` applied to ``numbers``, or its inverse.

    The Feistel network permutes the least even-width power of two that holds
    ``total``; results outside the range are permuted again until they fall inside.
    """
    bits = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    keys = [int(k) for k in np.random.default_rng(seed).integers(0, 2**63, ROUNDS)]
    out = np.asarray(numbers).astype(np.uint64)
    open_rows = np.arange(len(out))
    while len(open_rows):
        left, right = out[open_rows] >> bits, out[open_rows] & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (_round(left, key) & mask), left
            else:
                left, right = right, left ^ (_round(right, key) & mask)
        out[open_rows] = (left << bits) | right
        open_rows = open_rows[out[open_rows] >= total]
    return out.astype(np.int64)


def locate(number: int, total: int, shards: int, seed: int) -> tuple[int, int]:
    """Shard and slot of a row number."""
    place = int(permute(np.array([number]), total, seed)[0])
    return place % shards, place // shards


def number_at(shard: int, slot: int, total: int, shards: int, seed: int) -> int:
    """Row number at a shard and slot."""
    return int(permute(np.array([slot * shards + shard]), total, seed, inverse=True)[0])


def numbered(rows: DataFrame, *ids: str) -> DataFrame:
    """``rows`` with ``row_number`` from 0 without gaps, in an order fixed by ``ids``.

    Rows are counted per range of the ids' hash; the at most ``RANGES`` counts are
    broadcast as offsets, and rows are ordered only within their range.
    """
    mark = rows.withColumn("_hash", F.xxhash64(*ids)).withColumn("_range", F.pmod("_hash", F.lit(RANGES)).cast("int"))
    sizes = mark.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy("_hash", *ids))
    return (
        mark.withColumn("_within", within).join(F.broadcast(offsets), "_range")
        .withColumn("row_number", (F.col("_offset") + F.col("_within") - 1).cast("long"))
        .drop("_hash", "_range", "_offset", "_within")
    )


def _place(number: Column, total: int, seed: int) -> Column:
    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    return place(number)


def assign_shards(rows: DataFrame, shards: int, *ids: str, seed: int = 0) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` and ``slot`` (those names are replaced).

    Shard sizes differ by at most one row and slots count from 0 without gaps.  The
    result depends only on the values of ``ids``, the number of rows and ``seed``.
    Null ids are ordered like any value; rows with equal ids take their places in any
    order.  An empty table gives an empty result.  Pass narrow rows: they are shuffled.
    """
    total = rows.count()
    plain = rows.drop("row_number", "shard", "slot")
    placed = numbered(plain, *ids).withColumn("_place", _place(F.col("row_number"), total, seed))
    return placed.withColumn("shard", (F.col("_place") % shards).cast("int")).withColumn(
        "slot", F.floor(F.col("_place") / shards).cast("long")
    ).drop("_place")
