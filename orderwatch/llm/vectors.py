"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors of a label again and again near the median of a random
projection.  Vectors close to a split go to both sides, so close pairs seldom part, and
several trees make up for those that do.  Vectors are compared with all others of their
leaves.  Where to split is read from a few vectors of each place; every vector is indexed.

One pass over the vectors makes up to ``LEVELS`` splits in a row, and places that are
still large are split again in the next pass.  Only the names of a vector's leaves are
stored; the vectors themselves are stored once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.common import spread_join, stored
from orderwatch.llm.components import connected_components

TREES = 3
#: Vectors that a leaf should hold; places of up to four times as many stay whole.
LEAF = 512
#: Splits in a row in one pass, and vectors drawn for each leaf to choose them.
LEVELS, DRAWN = 8, 32
#: A place is not split where more than this share of it would go to both sides.
MOST_SHARED = 0.25
#: Leaves are compared in pairs of blocks of about this many vectors.
BLOCK = 1024


def _unit(vectors: pd.Series, size: int | None = None) -> np.ndarray:
    """The vectors at length 1; shorter ones are filled up with zeros."""
    size = size or max(map(len, vectors), default=1)
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v[:size]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


@lru_cache(TREES)
def _directions(step: int, tree: int, levels: int, size: int) -> np.ndarray:
    """A random direction for each split of a pass; node ``i`` has children ``2i + 1`` and ``2i + 2``."""
    found = np.random.default_rng((step, tree)).normal(size=(2**levels - 1, size))
    return (found / np.linalg.norm(found, axis=1, keepdims=True)).T


def _margin(size: int, close: float) -> float:
    """Half the standard deviation by which projections of a pair at the limit differ."""
    return math.sqrt(2 - 2 * close) / math.sqrt(size) / 2


def _threshold(along: np.ndarray, margin: float) -> float:
    """The median, or a quantile near it if a dense group lies there; infinite, which splits nothing, if none will do."""
    if not len(along):
        return math.inf
    places = np.quantile(along, (0.5, 0.4, 0.6, 0.3, 0.7))
    shared = np.array([(np.abs(along - p) < margin).mean() for p in places])
    best = 0 if shared[0] <= MOST_SHARED else int(shared.argmin())
    return float(places[best]) if shared[best] <= MOST_SHARED else math.inf


def _choose_splits(rows: pd.DataFrame, step: int, close: float) -> pd.DataFrame:
    """The thresholds of one place from the vectors drawn there; no row if it can't be split."""
    vectors, levels = _unit(rows["vector"]), int(rows["levels"].iat[0])
    along = vectors @ _directions(step, int(rows["tree"].iat[0]), levels, vectors.shape[1])
    margin, inside, found = _margin(vectors.shape[1], close), {0: np.arange(len(rows))}, []
    for node in range(2**levels - 1):
        own = inside.pop(node)
        found.append(_threshold(along[own, node], margin))
        off = along[own, node] - found[-1]
        inside[2 * node + 1], inside[2 * node + 2] = own[off < margin], own[off >= -margin]
    return pd.DataFrame({"place": rows["place"].iloc[:1], "thresholds": [found]})[: int(found[0] < math.inf)]


def _split(batches: Iterator[pd.DataFrame], step: int, close: float) -> Iterator[pd.DataFrame]:
    """The nodes below its place that each vector reaches."""
    for batch in batches:
        for (tree, size, nodes), rows in batch.groupby(["tree", batch["vector"].map(len), batch["thresholds"].map(len)]):
            levels, margin = int(nodes).bit_length(), _margin(size, close)
            off = _unit(rows["vector"]) @ _directions(step, int(tree), levels, size) - np.stack(rows["thresholds"])
            row, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
            for _ in range(levels):
                here = off[row, node]
                left, right = here < margin, here >= -margin
                row = np.concatenate((row[left], row[right]))
                node = np.concatenate((2 * node[left] + 1, 2 * node[right] + 2))
            yield rows[["id", "tree", "place"]].iloc[row].assign(node=node)


def leaves(classes: DataFrame, close: float) -> DataFrame:
    """``id, place``: the leaves that hold each vector of ``id, group, vector``, over all trees.

    Vectors of a group have one length.  Places with many vectors are few, so what is
    joined to them is small.
    """
    trees = F.explode(F.array(*map(F.lit, range(TREES)))).alias("tree")
    placed = classes.select("id", "vector", "group", trees).select("id", "vector", "tree", F.xxhash64("group", "tree").alias("place"))
    done, step = [], 0
    while True:
        counts = placed.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 4 * LEAF)
        levels = F.least(F.ceil(F.log2(F.col("n") / LEAF)), F.lit(LEVELS)).cast("int")
        large = counts.select("place", levels.alias("levels"), (F.pow(F.lit(2.0), levels) * DRAWN / F.col("n")).alias("rate"))
        draw = F.pmod(F.xxhash64(F.lit(step), "id"), F.lit(1 << 20)) / float(1 << 20)
        drawn = placed.join(large, "place").where(draw < F.col("rate")).select("place", "tree", "levels", "vector")
        splits = stored(
            drawn.groupBy("place").applyInPandas(lambda rows: _choose_splits(rows, step, close), "place long, thresholds array<double>"), "splits"
        )
        done.append(placed.join(splits, "place", "left_anti").select("id", "place"))
        if splits.isEmpty():
            return reduce(DataFrame.unionByName, done)
        moved = placed.join(splits, "place").mapInPandas(partial(_split, step=step, close=close), "id long, tree int, place long, node int")
        moved = stored(moved.select("id", "tree", F.xxhash64("place", "node").alias("place")), "moved")
        placed, step = moved.join(classes.select("id", "vector"), "id"), step + 1


def _compare(rows: pd.DataFrame, close: float) -> pd.DataFrame:
    """Links between two blocks of a leaf, or within one: per vector their number, and
    the least id of those it is connected with here.  A pair that shares several leaves
    is counted in the first of them."""
    first, second = rows["one"].iat[0], rows["two"].iat[0]
    a = rows[rows["block"] == first]
    b = a if first == second else rows[rows["block"] == second]
    if a.empty or b.empty:
        return pd.DataFrame({"id": [], "links": [], "least": []})
    size = max(map(len, rows["vector"]))
    linked = _unit(a["vector"], size) @ _unit(b["vector"], size).T >= close
    leaf = rows["leaf"].iat[0]
    before = {x: i for i, x in enumerate(sorted({x for own in rows["leaves"] for x in own if x < leaf}))}
    if before:
        marks = []
        for side in (a, b):
            mark = np.zeros((len(side), len(before)), np.float32)
            for i, own in enumerate(side["leaves"]):
                mark[i, [before[x] for x in own if x < leaf]] = 1
            marks.append(mark)
        linked &= marks[0] @ marks[1].T == 0
    if first == second:
        np.fill_diagonal(linked, False)
    links = [(a, linked @ b["copies"].to_numpy())] + ([] if first == second else [(b, linked.T @ a["copies"].to_numpy())])
    least_a, least_b = a["id"].to_numpy().copy(), b["id"].to_numpy().copy()
    top = max(least_a.max(), least_b.max())
    while True:
        new_a = np.minimum(least_a, np.where(linked, least_b, top).min(1))
        new_b = new_a if first == second else np.minimum(least_b, np.where(linked, new_a[:, None], top).min(0))
        if (new_a == least_a).all() and (new_b == least_b).all():
            break
        least_a, least_b = new_a, new_b
    out = pd.concat([pd.DataFrame({"id": s["id"], "links": n, "least": m}) for (s, n), m in zip(links, (least_a, least_b))])
    return out[out["links"] > 0]


def near_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", close: float = 0.98
) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row.

    Vectors with the same label and length are linked when their cosine, in double
    precision, is at least ``close``.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the least id reachable and ``kept`` marks that row.

    Null and zero vectors, vectors with null or non-finite components and rows without
    a label link with nothing.  Equal vectors are compared as one and counted as many.
    Ids are whole numbers and should be unique.  Other columns are not read.
    """
    kind = rows.schema[vector_col].dataType.simpleString()
    vector = F.col(vector_col) if kind == "array<float>" else F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(sound & F.col(label_col).isNotNull(), F.lit(False))
    group = F.concat_ws(":", F.col(label_col).cast("string"), F.size(vector))
    keyed = rows.select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), group.alias("group"),
        F.when(usable, F.concat_ws(":", group, F.xxhash64(vector), F.xxhash64(F.lit(1), vector))).alias("key"),
    )
    keys = stored(keyed.select("id", "key"), "vector-keys")
    classes = stored(
        keyed.where(F.col("key").isNotNull() & F.col("id").isNotNull())
        .groupBy("key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("group").alias("group"), F.any_value("vector").alias("vector")),
        "vector-classes",
    )
    places = stored(leaves(classes, close), "leaves")
    blocks = places.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = spread_join(places, blocks, "place", "id").groupBy("id").agg(F.collect_set(F.struct("place", "blocks")).alias("own"))
    dealt = (
        classes.join(own, "id").withColumn("leaves", F.col("own.place")).withColumn("in", F.explode("own"))
        .select("id", "copies", "group", "vector", "leaves", F.col("in.place").alias("leaf"), F.col("in.blocks").alias("blocks"))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))
    )
    found = stored(
        dealt.drop("blocks", "other").groupBy("group", "leaf", "one", "two")
        .applyInPandas(lambda rows: _compare(rows, close), "id long, links long, least long"),
        "vector-links",
    )
    components = connected_components(found.select("id", "least")).withColumnRenamed("node", "id")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = (
        classes.select("key", "id", "copies").join(counts, "id", "left").join(components, "id", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    component = F.coalesce("component_id", "id")
    return spread_join(keys, result, "key", "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
