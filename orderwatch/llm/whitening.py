"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With ``X`` the vectors less their mean, each step takes a direction ``v`` of the space and
the distributed products ``Xv`` and ``Xᵀu``, where ``u`` is ``Xv`` made orthogonal to the
earlier ones.  ``X`` becomes ``U B Vᵀ`` with a small upper bidiagonal ``B``, whose singular
values and vectors give the components and their deviations.

A ``u`` has an entry for each vector, so none is stored or gathered.  As ``u = Xw`` for a
short ``w``, tasks make it anew in each step, and a lost executor costs only its tasks.
The overlaps that full reorthogonalisation needs follow from the short vectors as well:
``Uᵀ(Xv) = (XᵀU)ᵀv``.  The covariance matrix is never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.common import stored

#: Vectors are stored in blocks of about this many numbers.
BLOCK = 1 << 20
#: With more tasks than this, so many others add up their partial sums before they go to the driver.
MOST_SUMS, ADDERS = 256, 16
#: Lengths below this share of the greatest deviation count as zero.
ZERO = 1e-12


@dataclass
class Whitening:
    """What whitening needs to know; ``components`` has a column for each component."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite entries; false for null and empty ones."""
    sound = F.forall(vector.cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(sound & (F.size(vector) > 0), F.lit(False))


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    if len(vectors) and all(len(v) == size for v in vectors):
        return np.array(vectors.tolist(), float)
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _packed(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    held, rows = [], 0
    for batch in batches:
        held.append(_matrix(batch["vector"], size))
        rows += len(batch)
        if rows * size >= BLOCK:
            yield pd.DataFrame({"block": [np.concatenate(held).tobytes()]})
            held, rows = [], 0
    if rows:
        yield pd.DataFrame({"block": [np.concatenate(held).tobytes()]})


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = sum(np.sum(batch["part"].tolist(), axis=0) for batch in batches if len(batch))
    if np.ndim(total):
        yield pd.DataFrame({"part": [total]})


def _sum_over(blocks: DataFrame, tasks: int, size: int, of_block) -> np.ndarray:
    """The sum of ``of_block(rows)``, an array, over all blocks, which ``tasks`` tasks read."""

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(of_block(np.frombuffer(b).reshape(-1, size)) for batch in batches for b in batch["block"])
        if np.ndim(total):
            yield pd.DataFrame({"part": [total]})

    sums = blocks.mapInPandas(parts, "part array<double>")
    if tasks > MOST_SUMS:
        sums = sums.repartition(ADDERS).mapInPandas(_added, "part array<double>")
    return np.sum([r["part"] for r in sums.collect()], axis=0)


def _orthogonal(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = x - basis @ (basis.T @ x)
    return x


def fit(rows: DataFrame, vector_col: str = "embedding", components: int = 8, precision: float = 1e-13, seed: int = 0) -> Whitening:
    """Mean and leading components of all usable vectors of ``rows``.

    Shorter vectors count as filled up with zeros.  Steps go on until the residual of each
    wanted component is below ``precision`` times the greatest deviation, twice from
    different starts so that components with equal deviations are all found, or until the
    whole space is used.  Directions in which the vectors don't differ give no component, so
    there may be fewer than asked for; without usable vectors there are none.
    """
    vectors = rows.where(usable(F.col(vector_col))).select(F.col(vector_col).cast("array<double>").alias("vector"))
    size, n = vectors.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    if not n:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    # Small partitions are read together, so that a step has no more tasks than blocks.
    packed = vectors.coalesce(-(-n * size // BLOCK)).mapInPandas(partial(_packed, size=size), "block binary")
    blocks = stored(packed, "vector-blocks")
    sum_over = partial(_sum_over, blocks, blocks.rdd.getNumPartitions(), size)
    sums = sum_over(lambda x: x.sum(0))
    mean = sums / n
    total = sum_over(lambda x: np.array([((x - mean) ** 2).sum()]))[0]

    rng = np.random.default_rng(seed)
    small = ZERO * np.sqrt(total)
    right, short, back = np.zeros((3, size, 0))  # V, W with U = XW, and XᵀU
    upper = np.zeros((0, 0))
    fresh_start, starts = True, 0
    steps_of_first = None
    while right.shape[1] < size and total > 0:
        if fresh_start:
            v = _orthogonal(rng.normal(size=size), right)
            v /= np.linalg.norm(v)
            starts += 1
        overlaps = back.T @ v
        w = v - short @ overlaps

        def products(x: np.ndarray, w: np.ndarray = w) -> np.ndarray:
            x = x - mean
            u = x @ w
            return np.append(u @ x, u @ u)

        found = sum_over(products)
        z, square = found[:-1], found[-1]
        again = short.T @ z  # what is left of the earlier u in this one
        w, z, square = w - short @ again, z - back @ again, square - again @ again
        length = np.sqrt(max(square, 0))
        w, z = (w / length, z / length) if length > small else (0 * w, 0 * z)
        k = right.shape[1]
        upper = np.pad(upper, ((0, 1), (0, 1)))
        upper[:k, k], upper[k, k] = overlaps + again, length if length > small else 0
        right, short, back = (np.column_stack(pair) for pair in ((right, v), (short, w), (back, z)))
        rest = _orthogonal(z, right)
        fresh_start = np.linalg.norm(rest) <= small
        v = rest if fresh_start else rest / np.linalg.norm(rest)
        p, s, q = np.linalg.svd(upper)
        wanted = min(components, k + 1)
        residuals = np.linalg.norm(back @ p[:, :wanted] - right @ q[:wanted].T * s[:wanted], axis=0)
        if k + 1 > components and (residuals <= precision * s[0]).all():
            if steps_of_first is None:
                steps_of_first, fresh_start = k + 1, True
            elif k + 1 >= 2 * steps_of_first:
                break
    if not right.shape[1]:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    _, s, q = np.linalg.svd(upper)
    count = min(components, int((s > small).sum()))
    return Whitening(n, sums, right @ q[:count].T, s[:count] / np.sqrt(n), s[:count] ** 2 / total)


def whiten(rows: DataFrame, model: Whitening, vector_col: str = "embedding") -> Column:
    """Coordinates of each vector along the components, at unit deviation; null for
    vectors that aren't :func:`usable`.  Entries past the model's length are ignored."""
    shared = rows.sparkSession.sparkContext.broadcast((model.mean, model.components / np.maximum(model.deviations, 1e-300)))

    @F.pandas_udf("array<double>")
    def coordinates(vectors: pd.Series) -> pd.Series:
        mean, scaled = shared.value
        sound = vectors.dropna().map(lambda v: v[: len(mean)])
        found = dict(zip(sound.index, (_matrix(sound, len(mean)) - mean) @ scaled))
        return pd.Series([found.get(i) for i in vectors.index], dtype=object)

    vector = F.col(vector_col).cast("array<double>")
    return coordinates(F.when(usable(vector), vector))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest absolute entry of the covariance of whitened rows minus the identity; 0 without rows."""
    rows = whitened.where(F.col(column).isNotNull())
    size = rows.agg(F.max(F.size(column))).first()[0] or 0
    if not size:
        return 0.0
    means = rows.agg(*[F.avg(F.get(column, F.lit(i))) for i in range(size)]).first()
    centred = [F.get(column, F.lit(i)) - F.lit(means[i]) for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    found = rows.agg(*[F.avg(centred[i] * centred[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
