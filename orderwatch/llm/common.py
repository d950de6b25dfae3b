"""Shared pieces: stored intermediates and a join that splits hot keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orderwatch.session import work_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: A key is hot when it holds more than one part in this many of all rows.
HOT_SHARE = 256
#: Keys with no more rows than this are never split.
LEAST_CHUNK = 2000
#: Entries of the sketch that finds hot keys; enough that none of them is missed.
SKETCH_SIZE = 2048


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The result is computed once, its lineage is cut, and any executor can read it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_join(many: DataFrame, one: DataFrame, key: str, by: str, how: str = "inner", counted: DataFrame | None = None) -> DataFrame:
    """Join ``many`` to ``one`` on ``key``, where ``key`` is unique in ``one``.

    A key that holds more than ``1 / HOT_SHARE`` of the rows of ``many`` is dealt
    over several tasks by the hash of column ``by``; its row of ``one`` is repeated
    once for each.  At most ``HOT_SHARE`` keys can be that frequent, so they are found
    at once with a small sketch; without any this is a plain join.  The keys are
    counted in ``counted``, by default ``many`` itself, which is then read twice and
    should be a stored table or cheap.  Null keys match nothing.
    """
    keys = many if counted is None else counted
    total, top = keys.agg(F.count(F.lit(1)), F.call_function("approx_top_k", F.col(key), F.lit(HOT_SHARE), F.lit(SKETCH_SIZE))).first()
    chunk = max(total / HOT_SHARE, LEAST_CHUNK)
    frequent = [(r["item"], math.ceil(r["count"] / chunk)) for r in top if r["count"] > chunk]
    if not frequent:
        return many.join(one, key, how)
    schema = StructType([StructField(key, keys.schema[key].dataType), StructField("_parts", IntegerType())])
    hot = F.broadcast(many.sparkSession.createDataFrame([f for f in frequent if f[0] is not None], schema))
    parts = F.when(F.col(key).isNull(), HOT_SHARE).otherwise(F.coalesce("_parts", F.lit(1)))
    left = many.join(hot, key, "left").withColumn("_slot", F.pmod(F.xxhash64(by), parts).cast("int")).drop("_parts")
    right = one.join(hot, key, "left").withColumn("_slot", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return left.join(right, [key, "_slot"], how).drop("_slot")


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
