"""Quality rules: text statistics and a likelihood ratio of hashed n-grams.

Single tokens and pairs of neighbouring tokens are hashed to buckets.  A bucket's
weight is the log of its share in trusted documents over its share in the whole
corpus; a document's score is the mean weight of its n-grams.  Everything here is
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.common import WORD

BUCKETS = 1 << 14
#: A run of letters and digits, or a run of other characters that aren't white space.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
SYMBOLS = "[#*$%&|<>]+"
WINDOW = 5
VERDICT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept")


def _token_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))


def _bucket(value: Column) -> Column:
    return value.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _run(values: Column, start: int, shorter: int) -> Column:
    """The elements from place ``start`` on (from 0), ``shorter`` fewer than there are."""
    return F.slice(values, F.lit(start + 1), F.greatest(F.size(values) - shorter, F.lit(0)))


def _total_weight(hashes: Column, weights: Column) -> Column:
    """Sum of the weights of the tokens and of the pairs of neighbouring tokens."""
    add = lambda total, h: total + F.get(weights, _bucket(h))
    pairs = F.zip_with(_run(hashes, 0, 1), _run(hashes, 1, 1), lambda x, y: F.xxhash64(x, y))
    return F.aggregate(pairs, F.aggregate(hashes, F.lit(0.0), add), add)


def _held(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read as values: the one-row ``explode`` keeps
    the optimizer from repeating their expressions inside lambdas."""
    held = F.explode(F.array(F.struct(*[c.alias(n) for n, c in columns.items()])))
    return df.withColumn("_held", held).select("*", *[F.col(f"_held.{n}").alias(n) for n in columns]).drop("_held")


def ngram_weights(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str, most: int) -> Column:
    """A constant array with a weight for each of the ``BUCKETS`` buckets.

    At most ``most`` trusted ids are used, those with the least hashes, so they can be
    broadcast; the corpus side counts every document.  Trusted shares are smoothed
    towards those of the corpus, so few trusted documents give small weights and none
    give weights of 0.
    """
    ids = (
        trusted.select(F.col(id_col).alias("_id")).where(F.col("_id").isNotNull()).distinct()
        .orderBy(F.xxhash64("_id"), "_id").limit(most).withColumn("_trusted", F.lit(1))
    )
    tokens = _held(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), hashes=_token_hashes(F.col("_text")))
    after = F.get("hashes", F.col("_at") + 1)
    counts = (
        tokens.join(F.broadcast(ids), "_id", "left")
        .select("_trusted", "hashes", F.posexplode("hashes").alias("_at", "_hash"))
        .select("_trusted", F.explode(F.array(_bucket(F.col("_hash")), F.when(after.isNotNull(), _bucket(F.xxhash64("_hash", after))))).alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("_trusted").alias("t"))
    )
    filled = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").fillna(0)
    ordered = filled.agg(
        F.array_sort(F.collect_list(F.struct("bucket", "n", "t"))).alias("rows"), F.sum("n").alias("ns"), F.sum("t").alias("ts")
    )
    corpus = lambda r: (r["n"] + 1) / (F.col("ns") + BUCKETS)
    ratio = lambda r: F.log((r["t"] + BUCKETS * corpus(r)) / (F.col("ts") + BUCKETS) / corpus(r))
    weights = ordered.select(F.to_json(F.transform("rows", ratio))).first()[0]
    return F.from_json(F.lit(weights), "array<double>")


def text_statistics(words: Column, text: Column) -> dict[str, Column]:
    """Counts over a text and the array of its words (see :func:`score_quality`)."""
    lines = F.array_remove(F.split(text, "\n"), "")
    filled = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = F.when(F.size(F.array_distinct(lines)) < F.size(lines), F.size(filled) - F.size(F.array_distinct(filled)))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.concat_ws("", words)).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": F.coalesce(repeats, F.lit(0)).cast("long"),
    }


def _window_hashes(hashes: Column) -> Column:
    """A hash of every window of ``WINDOW`` neighbouring word hashes."""
    windows = F.arrays_zip(*[_run(hashes, k, WINDOW - 1).alias(f"w{k}") for k in range(WINDOW)])
    return F.transform(windows, lambda w: F.xxhash64(w))


def _sorted_if_repeated(windows: Column) -> Column:
    """The windows with their places in order of their hashes; null if no window repeats."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed)


def _repeated_words(placed: Column) -> Column:
    """Words covered by windows that occur more than once; such a window has an equal neighbour in ``placed``."""
    same = lambda x, i: F.coalesce(F.get(placed, i)["h"] == x["h"], F.lit(False))
    repeated = F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1))
    at = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("covered"))
    step = lambda s, i: F.struct(i.alias("last"), (s["covered"] + F.least(i - s["last"], F.lit(WINDOW))).alias("covered"))
    return F.coalesce(F.aggregate(at, start, step, lambda s: s["covered"]), F.lit(0))


def score_quality(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    least_score: float = -0.25, most_trusted: int = 20_000,
) -> DataFrame:
    """Statistics, score and verdict for every row of ``docs``.

    Returns ``id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score, kept``.  ``base_failed`` marks texts with fewer than 10 words
    or with over a fifth of their words in repeated windows of five.  Others are kept
    if their score is at least ``least_score``.

    ``trusted`` lists ids of documents known to be good.  Null and empty texts count
    as no words and fail.  Rows that repeat an id are scored one by one.  Other columns
    of ``docs`` are not read.
    """
    weights = ngram_weights(docs, trusted, id_col, text_col, most_trusted)
    rows = docs.select(F.struct(id_col).alias("_row"), F.col(text_col).alias("_text"))
    return _scored(rows, weights, least_score).select("_row.*", *VERDICT)


def keep_good(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    least_score: float = -0.25, most_trusted: int = 20_000,
) -> DataFrame:
    """The whole rows of ``docs`` that :func:`score_quality` keeps, without a join."""
    weights = ngram_weights(docs, trusted, id_col, text_col, most_trusted)
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_text"))
    return _scored(rows, weights, least_score).where("kept").select("_row.*")


def _scored(rows: DataFrame, weights: Column, least_score: float) -> DataFrame:
    """``_row`` and the columns of ``VERDICT`` for rows of ``_row, _text``."""
    rows = _held(
        rows.withColumn("_text", F.coalesce("_text", F.lit(""))),
        words=F.regexp_extract_all(F.col("_text"), F.lit(WORD), F.lit(0)), hashes=_token_hashes(F.col("_text")),
    )
    rows = _held(rows, word_hashes=F.transform("words", lambda w: F.xxhash64(w)))
    rows = _held(rows, windows=_window_hashes(F.col("word_hashes")))
    rows = _held(rows, placed=_sorted_if_repeated(F.col("windows")))
    mean = _total_weight(F.col("hashes"), weights) / F.greatest(2 * F.size("hashes") - 1, F.lit(1))
    stats = text_statistics(F.col("words"), F.col("_text"))
    out = rows.select(
        "_row", *[c.alias(n) for n, c in stats.items()], _repeated_words(F.col("placed")).cast("long").alias("n_repeat_words"), mean.alias("score")
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score))
