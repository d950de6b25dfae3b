"""Language identification from averaged hashed subword embeddings.

A text is the mean of the embeddings of its character n-grams, and a linear softmax
turns the mean into a language.  Both are trained with stochastic gradient descent in
numpy on a bounded sample of labelled documents.  A part of the sample is held back to
set the softmax temperature and the limits below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.common import spread_join

BUCKETS = 1 << 17
SIZES = (2, 3, 4)
DIMENSIONS = 16
#: No language.
UNDETERMINED = "und"
#: Texts are hashed in pieces of this many characters, so memory doesn't follow their length.
PIECE = 1 << 20


@dataclass
class LanguageModel:
    """``table`` has a logit for each bucket and language; ``seen`` marks the buckets of the sample."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    seen: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0
    least_seen: float = 0.0


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def subwords(text: str) -> np.ndarray:
    """Buckets of the n-grams within the text's words, word edges included; empty without letters."""
    found = []
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(text[at : at + PIECE].lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.concatenate(([0], np.where(_letters()[codes], codes, 0), [0])).astype(np.uint64)
        letter = codes > 0
        for n in SIZES:
            count = len(codes) - n + 1
            if count < 1:
                continue
            inside = letter[:count] | letter[n - 1 :] if n == 2 else letter[1 : count + 1].copy()
            for k in range(2, n - 1):
                inside &= letter[k : k + count]
            mixed = np.full(count, n, np.uint64)
            for k in range(n):
                mixed = (mixed ^ codes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
            found.append((mixed[inside] >> np.uint64(40)).astype(np.int64) & (BUCKETS - 1))
    return np.concatenate(found) if found else np.empty(0, np.int64)


def _examples(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """Buckets of each whole text and of ``parts`` short runs of its words, so short texts are learnt too."""
    for batch in batches:
        out = []
        for text, language in zip(batch["text"], batch["language"]):
            words = text.split()
            rng = np.random.default_rng(len(text))
            runs = [words[i : i + n] for i, n in zip(rng.integers(0, max(1, len(words)), parts), rng.integers(1, 25, parts))]
            for piece in [text, *map(" ".join, runs)]:
                used, counts = np.unique(subwords(piece), return_counts=True)
                if len(used):
                    out.append((language, used.astype(np.int32).tobytes(), (counts / counts.sum()).astype(np.float32).tobytes()))
        yield pd.DataFrame(out, columns=["language", "used", "shares"])


def fit(examples: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 0.4, seed: int = 0) -> LanguageModel:
    """Train on ``(language, buckets, shares)``; every fourth example only calibrates."""
    languages = sorted({e[0] for e in examples})
    number = {name: i for i, name in enumerate(languages)}
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    seen = np.zeros(BUCKETS, bool)
    order = rng.permutation(len(examples))
    held, learnt = order[: len(order) // 4], order[len(order) // 4 :]
    for i in learnt:
        seen[examples[i][1]] = True
    steps, step = max(1, epochs * len(learnt)), 0
    for _ in range(epochs):
        for i in rng.permutation(learnt):
            language, used, shares = examples[i]
            mean = shares @ embeddings[used]
            logits = mean @ weights + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[number[language]] -= 1
            now = rate * (1 - step / steps)
            # Shares are small, so embeddings take a larger step than the softmax.
            embeddings[used] -= (now * 20) * np.outer(shares, weights @ error)
            weights -= now * np.outer(mean, error)
            bias -= now * 0.1 * error
            step += 1
    model = LanguageModel(languages, embeddings @ weights, bias, seen)
    return _calibrate(model, [examples[i] for i in held], number) if len(held) else model


def _calibrate(model: LanguageModel, held: list, number: dict[str, int], precision: float = 0.98) -> LanguageModel:
    """Set the temperature by likelihood, the least score by precision and the least share of known n-grams."""
    logits = np.array([shares @ model.table[used] + model.bias for _, used, shares in held])
    truth = np.array([number[e[0]] for e in held])
    scaled = lambda t: logits / t - np.log(np.exp(logits / t - (logits / t).max(1, keepdims=True)).sum(1, keepdims=True)) - (logits / t).max(1, keepdims=True)
    grid = np.geomspace(0.05, 20, 60)
    model.temperature = float(min(grid, key=lambda t: -scaled(t)[np.arange(len(truth)), truth].mean()))
    scores = np.exp(scaled(model.temperature)).max(1)
    order = np.argsort(-scores)
    right = np.cumsum((logits.argmax(1) == truth)[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    # Precision never costs more than one in a thousand of the right predictions.
    fair = scores[logits.argmax(1) == truth]
    limits = [scores[order[good[-1]]]] if len(good) else [1.0]
    model.least_score = float(min(limits + ([np.quantile(fair, 0.001)] if len(fair) else [])))
    known = np.array([shares[model.seen[used]].sum() for _, used, shares in held])
    model.least_seen = float(np.quantile(known, 0.001)) / 2
    return model


def train(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most: int = 2000, parts: int = 3
) -> LanguageModel:
    """A model from at most ``most`` labelled documents, spread evenly over the languages.

    Documents without text or language are left out; the ids only choose the sample.
    Without labelled documents the model knows no language.
    """
    labelled = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("language")).dropna()
    counts = labelled.groupBy("language").agg(F.count(F.lit(1)).alias("_n"))
    # A share of the count as a double, as their product leaves the range of a long for frequent languages.
    draw = F.pmod(F.xxhash64("_id"), F.lit(1 << 40)) / F.lit(float(1 << 40)) * F.col("_n")
    chosen = spread_join(labelled.select("_id", "language"), counts, "language", "_id").select("_id", draw.alias("_draw")).orderBy("_draw", "_id").limit(most)
    sample = labelled.join(F.broadcast(chosen.select("_id").distinct()), "_id", "left_semi").limit(2 * most)
    rows = sample.select("text", "language").mapInPandas(
        partial(_examples, parts=parts), "language string, used binary, shares binary"
    ).collect()
    examples = sorted((r[0], bytes(r[1]), bytes(r[2])) for r in rows)
    return fit([(a, np.frombuffer(b, np.int32), np.frombuffer(c, np.float32)) for a, b, c in examples])


def predict(text: str | None, model: LanguageModel) -> tuple[str, float, bool]:
    """Language, score from 0 to 1, and whether the prediction is accepted."""
    used = subwords(text) if text else np.empty(0, np.int64)
    if not len(used) or not model.languages:
        return UNDETERMINED, 0.0, False
    logits = (np.take(model.table, used, 0).mean(0) + model.bias).astype(np.float64) / model.temperature
    shares = np.exp(logits - logits.max())
    score = float(shares.max() / shares.sum())
    accepted = score >= model.least_score and float(model.seen[used].mean()) >= model.least_seen
    return model.languages[int(logits.argmax())], score, accepted


def identify(text: Column, docs: DataFrame, model: LanguageModel) -> Column:
    """``struct<lang_pred, score, accepted>`` for each text.

    Null texts and texts without letters are ``und`` with score 0 and not accepted.
    Texts too uncertain, or mostly of n-grams that the sample never showed, keep their
    likeliest language but are not accepted.  Any length of text is read whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t, shared.value) for t in texts], columns=["lang_pred", "score", "accepted"])

    return predicted(text)
