"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.common import spread_join, stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over ``edges`` (``a > b``).

    Every node finds the least node among its neighbours and itself.  In the
    large step its greater neighbours are linked to that least node; in the small
    step its smaller neighbours and the node itself are.
    """
    if large:
        pairs = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
    else:
        pairs = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = spread_join(pairs, least, "u", "v")
    if large:
        out = linked.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return out.where(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns of ids).

    The component is its least node.  Rows with a null end and loops are ignored;
    repeated edges and either direction give the same result.  No edges give no
    rows.  Neighbour lists are never gathered: each step needs only a minimum per
    node, and hot nodes are split over tasks.
    """
    a, b = edges.columns[:2]
    state = stored(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "edges",
    )
    mark = None
    while True:
        # Stars are a fixed point of both steps: the edge set then stays the same.
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        state = stored(_star(stored(_star(state, large=True), "large"), large=False), "small")
    roots = state.select(F.col("b").alias("node")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
