"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every document draws an exponential key divided by its quality weight, so documents
in order of their keys are a weighted sample without replacement.  A source's target
is filled by complete passes over the source first; what is left is taken from the
front of that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.llm.common import spread_join, stored, word_count

#: Keys are summed within this many ranges per source before single documents are.
RANGES = 4096


def quality_weight(text: Column) -> Column:
    """Share of letters, digits and white space among the characters, at least 0.05; 0.05 for no text."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L}\p{N}\s]+", ""))
    return F.greatest(F.coalesce(plain / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share the sum
    of all sizes.  No target exceeds ``most`` times its source's size: what is above is
    shared again by weight among the others.  The cap binds in the order of size per
    weight, so one ordered pass over the sources finds where it stops.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).alias("_w")
    )
    tight = Window.orderBy((F.col("source_size") / F.col("_w")).asc(), F.col("source").asc_nulls_last())
    before = tight.rowsBetween(Window.unboundedPreceding, -1)
    left_size = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    left_weight = F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0))
    level = weighed.withColumn("_level", left_size / left_weight)
    # A source is capped while its share at the level before it exceeds its cap.
    free = F.min(F.when(F.col("_w") * F.col("_level") <= most * F.col("source_size"), F.struct(F.col("source_size") / F.col("_w"), "_level"))).over(everything)
    share = F.col("_w") * F.coalesce(free["_level"], F.lit(float("inf")))
    return level.select("source", "source_size", F.least(share, most * F.col("source_size")).cast("double").alias("target"))


def mix(
    docs: DataFrame, weight: Column, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0,
) -> DataFrame:
    """``id, size, source_size, target, copies, taken`` for every row of ``docs``.

    ``size`` is the number of words and ``taken`` is ``copies`` times it.  The document
    at the edge of a target is taken if that comes nearer to it, so a source misses its
    target by at most half a document.

    Null and blank texts have size 0 and are taken as often as complete passes take
    their source.  Null sources are one source.  Equal ids draw equal keys; ties are
    broken by size.  The same rows and ``seed`` give the same result.  An empty table
    gives no rows.
    """
    raw = F.xxhash64(F.lit(seed), F.col(id_col))
    uniform = (F.shiftrightunsigned(raw, 11).cast("double") + 0.5) / float(2**53)
    rows = stored(
        docs.select(
            F.col(id_col).alias("_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
            (-F.log(uniform) / weight).alias("_key"),
        )
        # Keeps the order of the keys and spreads them, whatever the weights.
        .withColumn("_range", F.floor(F.col("_key") / (1 + F.col("_key")) * RANGES).cast("int"))
        .withColumn("_source", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n"))),
        "mix-rows",
    )
    ranges = stored(rows.groupBy("_source", "source", "_range").agg(F.sum("size").alias("_size")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, most)
    passes = F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)))
    targets = targets.select(
        F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n")).alias("_source"), "source_size", "target",
        F.coalesce(passes, F.lit(0)).cast("long").alias("_passes"),
    ).withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size"))
    # Where the running size of a source's ranges crosses what is left of its target.
    upto = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        ranges.withColumn("_before", F.coalesce(F.sum("_size").over(upto), F.lit(0)))
        .join(targets.select("_source", "_rest"), "_source")
        .where(F.col("_before") < F.col("_rest"))
        .groupBy("_source").agg(F.max(F.struct("_range", "_before")).alias("_edge"))
    )
    plan = stored(targets.join(edges, "_source", "left"), "mix-plan")
    marked = spread_join(rows, plan, "_source", "_id")
    at_edge = F.col("_range") == F.col("_edge._range")
    outside = marked.where(~F.coalesce(at_edge, F.lit(False))).withColumn(
        "_extra", F.coalesce(F.col("_range") < F.col("_edge._range"), F.lit(False)).cast("int")
    )
    within = Window.partitionBy("_source").orderBy("_key", "_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_edge._before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    edge = marked.where(at_edge).withColumn("_extra", (middle <= F.col("_rest")).cast("int"))
    copies = (F.col("_passes") + F.col("_extra")).cast("long")
    return outside.unionByName(edge).select(
        F.col("_id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
