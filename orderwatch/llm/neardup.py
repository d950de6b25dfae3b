"""Near-duplicate documents: MinHash banding, exact confirmation, connected components.

Equal word sequences form one class first, so only different texts are compared.
Classes that share a band of hash minima are candidates.  Two exact upper bounds on
their overlap then leave out most pairs of a large group before any shingle sets meet:

* a shingle that no other candidate has cannot be in an overlap;
* with the other shingles counted in bins, an overlap is at most the sum of the
  smaller counts.

Candidates of a band are first compared with its most typical member, which settles
nearly all of a group with one comparison per document.  After that only documents
of different components that still pass both bounds are compared.  The first bound
limits the sizes that a partner can have, and only documents of such sizes meet: texts
that fill the same template in their own way share bands by the thousand, but have no
size at which the template alone would be enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.common import spread_join, stored
from orderwatch.llm.components import connected_components

#: Bands and minima per band: a pair at 0.8 is missed with probability (1 - 0.8**4)**24, about 3 in a million.
BANDS, ROWS = 24, 4
BINS = 64
#: Sizes of shingle sets are compared in classes about this much apart.
SIZE_STEP = 1.02


def shingles(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles.

    Fewer words than ``width`` give one shingle of the whole sequence; no words give none.
    """
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b"\n".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    factors = np.random.default_rng(7).integers(1, 2**63, width, np.uint64) * np.uint64(2) + np.uint64(1)
    n = len(words) - width + 1
    mixed = np.zeros(n, np.uint64)
    for i, factor in enumerate(factors):
        mixed += hashes[i : i + n] * factor
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def band_keys(values: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band from the minima of ``bands * rows`` universal hash functions."""
    rng = np.random.default_rng(11)
    a = (rng.integers(0, 2**31, (bands * rows, 1)) * 2 + 1).astype(np.uint32)
    b = rng.integers(0, 2**32, (bands * rows, 1)).astype(np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 256):  # blocks that stay in the processor's cache
        np.minimum(least, (a * short[i : i + 256] + b).min(1), out=least)
    least = least.reshape(bands, rows)
    return np.array([xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) for i, row in enumerate(least)], np.uint64)


def _words(text: str | None) -> list[bytes]:
    """Words split at ASCII white space, with A-Z lower-cased (what the bytes methods do)."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def _fingerprints(batches: Iterator[pd.DataFrame], width: int, bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text in batch["text"]:
            words = _words(text)
            values = shingles(words, width)
            digest = xxhash.xxh3_128_hexdigest(b"\n".join(words)) if words else None
            keys = band_keys(values, bands, rows).view(np.int64) if words else None
            out.append((len(values), digest, keys))
        yield pd.DataFrame(out, columns=["n_shingles", "digest", "bands"]).assign(id=batch["id"].to_numpy())


def _shingle_sets(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "shingles": [shingles(_words(t), width).view(np.int64) for t in batch["text"]]})


def _profiles(batches: Iterator[pd.DataFrame], bins: int) -> Iterator[pd.DataFrame]:
    """Counts of the shingles that other candidates have too, in bins."""
    for batch in batches:
        shared, counts = [], []
        for own, alone in zip(batch["shingles"], batch["alone"]):
            rest = own if alone is None else np.setdiff1d(own, alone, assume_unique=True)
            shared.append(len(rest))
            counts.append(np.bincount(np.asarray(rest, np.int64) & (bins - 1), minlength=bins).astype(np.int32))
        yield pd.DataFrame({"id": batch["id"], "n": batch["shingles"].map(len), "shared": shared, "bins": counts})


def _close(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    return overlap * 100 >= (n + m - overlap) * percent


def _size_class(n: Column) -> Column:
    return F.floor(F.log(n.cast("double")) / math.log(SIZE_STEP)).cast("int")


def _partner_classes(n: Column, shared: Column, percent: int) -> Column:
    """Size classes of all partners with which a set of ``n`` shingles, ``shared`` of them with
    others, can be close enough; null if there are none."""
    least = F.ceil(n * percent / 100)
    most = F.floor((shared * (100 + percent) - n * percent) / percent)
    return F.when(most >= least, F.sequence(_size_class(least), _size_class(most)))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct pairs ``a, b`` whose full shingle sets are close enough."""
    with_a = spread_join(pairs, sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a", "b")
    with_b = spread_join(with_a, sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b", "a", counted=pairs)
    overlap = F.size(F.array_intersect("sa", "sb"))
    return with_b.where(_close(overlap, F.size("sa"), F.size("sb"), percent)).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles overlap by at
    least ``percent`` of their union; ``component_id`` is the least id reachable and
    ``kept`` marks the document that stays for it.

    Null, empty and blank texts have no shingles and link with nothing.  Ids should
    be unique: rows that repeat an id share its component.  A null id stays a row of
    its own with a null component, and is kept.  Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    prints = stored(
        texts.mapInPandas(
            partial(_fingerprints, width=width, bands=BANDS, rows=ROWS),
            f"id {kind}, n_shingles long, digest string, bands array<long>",
        ),
        "fingerprints",
    )
    # One class for each different word sequence, named by its least id.
    classes = stored(
        prints.where(F.col("digest").isNotNull() & F.col("id").isNotNull())
        .groupBy("digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands")),
        "classes",
    )
    bands = classes.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > 1).select("band")
    members = stored(spread_join(bands, shared, "band", "id"), "members")

    candidates = members.select("id").distinct()
    sets = stored(
        texts.join(candidates, "id", "left_semi").mapInPandas(
            partial(_shingle_sets, width=width), f"id {kind}, shingles array<long>"
        ),
        "shingle-sets",
    )
    alone = (
        sets.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("_docs"))
        .where(F.col("_docs") == 1)
        .groupBy("id").agg(F.collect_list("shingle").alias("alone"))
    )
    profiles = stored(
        sets.join(alone, "id", "left").mapInPandas(
            partial(_profiles, bins=BINS), f"id {kind}, n int, shared int, bins array<int>"
        ).where(F.col("shared") * 100 >= F.col("n") * percent),
        "profiles",
    )
    # The most typical member of a band has the smallest share of shingles of its own.
    narrow = stored(members.join(profiles.select("id", "n", "shared"), "id"), "open-members")
    typical = narrow.groupBy("band").agg(
        F.min(F.struct((1 - F.col("shared") / F.col("n")).alias("own"), (-F.col("n")).alias("less"), F.col("id").alias("b"))).alias("t")
    ).select("band", "t.b", (-F.col("t.less")).alias("m"))
    starred = spread_join(narrow, typical, "band", "id")
    first = stored(
        starred.where((F.col("id") != F.col("b")) & _close(F.least("shared", "m"), F.col("n"), F.col("m"), percent))
        .select(F.col("id").alias("a"), "b").distinct(),
        "first-pairs",
    )
    links = stored(_confirmed(first, sets, percent), "first-links")
    labels = connected_components(links)

    rest = stored(_open_pairs(members, profiles, labels, percent), "open-pairs")
    more = _confirmed(rest, sets, percent)
    # Earlier components stand for their links, so only new ones cost further steps.
    groups = connected_components(labels.toDF("a", "b").unionByName(more))

    found = (
        classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("digest", F.coalesce("component", "id").alias("component_id"), "copies", "id")
        .where((F.col("copies") > 1) | (F.col("component_id") != F.col("id")))
        .select("digest", "component_id")
    )
    component = F.coalesce("component_id", "id")
    return spread_join(prints.select("id", "n_shingles", "digest"), found, "digest", "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _open_pairs(members: DataFrame, profiles: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a, b`` that share a band, lie in different components and pass both bounds.

    In each band, members outside its largest component meet all others of a fitting size,
    so a band that the first comparisons settled costs nothing here.
    """
    known = profiles.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = stored(members.join(known, "id"), "placed")
    sizes = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("_size"))
    main = (
        sizes.groupBy("band").agg(F.max(F.struct("_size", "component")).alias("top"), F.count(F.lit(1)).alias("_parts"))
        .where(F.col("_parts") > 1).select("band", F.col("top.component").alias("main"))
    )
    mixed = stored(spread_join(placed, main, "band", "id"), "mixed")
    left = mixed.where(F.col("component") != F.col("main")).select(
        "band", F.explode(_partner_classes(F.col("n"), F.col("shared"), percent)).alias("size"),
        *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "shared", "bins", "component")],
    )
    right = mixed.select("band", _size_class(F.col("n")).alias("size"), "main", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "shared", "bins", "component")])
    bound = F.aggregate(F.zip_with("bins_a", "bins_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    return (
        left.join(right, ["band", "size"])
        .where(
            (F.col("component_a") != F.col("component_b"))
            & ((F.col("component_b") == F.col("main")) | (F.col("id_a") < F.col("id_b")))
            & _close(F.least("shared_a", "shared_b"), F.col("n_a"), F.col("n_b"), percent)
            & _close(bound, F.col("n_a"), F.col("n_b"), percent)
        )
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .distinct()
    )
