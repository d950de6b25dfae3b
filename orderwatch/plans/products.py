"""Product types of orders: from a term dictionary, from page tags, and learned."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, NGram, RegexTokenizer, SQLTransformer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.config import CUTOFF_DATE
from orderwatch.functions.dates import parse_display_date
from orderwatch.functions.money import AMOUNT_TYPE, parse_amount
from orderwatch.functions.text import strip_ws
from orderwatch.operators.attribution import computed_once
from orderwatch.session import materialize

# Terms are looked up by their first characters, at most this many.
GRAM = 3
# Characters of a text that are looked at together, at least.
CHUNK = 1000
# A dictionary with no more than this many bytes is sent to every task.
SMALL_DICTIONARY = 8 << 20


def clean_terms(terms: DataFrame) -> DataFrame:
    """Usable dictionary rows: trimmed, non-empty term, non-null product, lower-cased."""
    return (
        terms.select(F.lower(strip_ws(F.col("term"))).alias("term"), "product")
        .where((F.col("term") != "") & F.col("product").isNotNull())
        .distinct()
    )


def match_terms(texts: DataFrame, terms: DataFrame, text: str = "description", key="url") -> DataFrame:
    """``key, product`` for every dictionary term found (any case) in a text.

    ``key`` is a column name or a list of them; ``texts`` is read twice and should be a
    stored table.  Texts are cut into chunks, each with the start of the next.  The distinct
    groups of ``GRAM`` characters in a chunk meet the terms that start with them (or the whole
    of a shorter term), and only those few terms are looked for in the chunk.  So no text or
    window is dealt out by its characters, and the time for a text grows with its length.
    """
    keys = [key] if isinstance(key, str) else list(key)
    dictionary = materialize(clean_terms(terms).withColumn("_g", F.substring("term", 1, GRAM)))
    found = dictionary.agg(
        F.max(F.length("term")).alias("longest"), F.sort_array(F.collect_set(F.length("_g"))).alias("grams"),
        F.sum(F.octet_length("term") + F.octet_length("product")).alias("bytes"),
    ).first()
    longest = found["longest"] or 1
    cut = F.regexp_extract_all(F.lower(F.col(text)), F.lit(f"(?s).{{1,{max(CHUNK, longest)}}}"), F.lit(0))
    following = lambda i: F.coalesce(F.substring(F.get("_c", i + 1), 1, longest - 1), F.lit(""))
    chunks = (
        computed_once(texts.select(*keys, cut.alias("_c")))
        .select(*keys, F.explode(F.transform("_c", lambda c, i: F.concat(c, following(i)))).alias("_t"))
        .withColumn("_id", F.struct(F.xxhash64("_t", *keys).alias("h"), F.xxhash64(F.lit(1), "_t", *keys).alias("i")))
    )
    # The look-ahead matches at every position, so neighbouring groups overlap.
    grams = F.concat(*[F.regexp_extract_all("_t", F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in found["grams"] or [1]])
    starts = chunks.select("_id", F.explode(F.array_distinct(grams)).alias("_g"))
    by_start = dictionary if (found["bytes"] or 0) > SMALL_DICTIONARY else F.broadcast(dictionary)
    candidates = starts.join(by_start, "_g").groupBy("_id").agg(F.collect_set(F.struct("term", "product")).alias("_terms"))
    return (
        chunks.join(candidates, "_id")
        .select(*keys, F.explode(F.filter("_terms", lambda t: F.contains("_t", t["term"]))["product"]).alias("product"))
    )


def summarize_product_types(details: DataFrame, terms: DataFrame) -> DataFrame:
    """``url, products``: sorted distinct products whose terms the description holds."""
    # The descriptions feed the matches and the list of pages; checkpoint them so
    # each page is parsed once.
    details = materialize(details.select("url", "description"))
    hits = match_terms(details, terms).groupBy("url").agg(F.collect_set("product").alias("_p"))
    return details.select("url").join(hits, "url", "left").select(
        "url", F.array_sort(F.coalesce("_p", F.array().cast("array<string>"))).alias("products")
    )


def product_mix_by_year(details: DataFrame) -> DataFrame:
    """Pages per product tag and filing year (year of the first filing date)."""
    year = F.year(parse_display_date(F.get(F.col("initial_filing_date"), 0)))
    return (
        details.where(F.col("products").isNotNull())
        .select(year.alias("year"), F.explode(F.array_distinct("products")).alias("product"))
        .where(F.col("year").isNotNull())
        .groupBy("product", F.col("year").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )


def institution_penalty_totals(details: DataFrame, cutoff: str = CUTOFF_DATE) -> DataFrame:
    """Penalty and redress per institution on orders filed since the cutoff."""
    filed = parse_display_date(F.get(F.col("initial_filing_date"), 0))
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return (
        details.where(filed >= F.lit(cutoff).cast("date"))
        .withColumn("institution", strip_ws(F.col("institution")))
        .where(F.col("institution").isNotNull())
        .groupBy("institution")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.sum(F.coalesce(parse_amount(F.col("civil_money_penalty")), zero)).cast(AMOUNT_TYPE).alias("total_penalty"),
            F.sum(F.coalesce(parse_amount(F.col("redress_amount")), zero)).cast(AMOUNT_TYPE).alias("total_redress"),
        )
    )


# -- learned product types -------------------------------------------------

def _terms():
    """Words and word pairs of the description."""
    return PipelineModel(
        [
            RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"\W+", toLowercase=True),
            NGram(n=2, inputCol="_tokens", outputCol="_pairs"),
            SQLTransformer(statement="SELECT *, concat(_tokens, _pairs) AS _terms FROM __THIS__"),
        ]
    )


def telling_terms(pages: DataFrame, top_terms: int) -> dict[str, list[str]]:
    """The ``top_terms`` terms most associated with each product (chi-squared test).

    ``pages`` has ``labels, _terms``.  Every term of every page is counted, with and
    without each product.
    """
    pages = pages.withColumn("labels", F.array_compact("labels"))
    n = pages.count()
    sizes = pages.select(F.explode("labels").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("pos")).orderBy("product").collect()
    if not sizes:
        return {}
    # The null label counts all pages of a term.
    labels = F.explode(F.concat("labels", F.array(F.lit(None).cast("string"))))
    pairs = pages.select(F.array_distinct("_terms").alias("_terms"), labels.alias("product")).select("product", F.explode("_terms").alias("term"))
    counts = (
        pairs.groupBy("term", "product").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("term").agg(
            F.max(F.when(F.col("product").isNull(), F.col("n"))).cast("double").alias("df"),
            F.map_from_entries(F.collect_list(F.when(F.col("product").isNotNull(), F.struct("product", "n")))).alias("with"),
        )
    )
    products = F.explode(F.array(*[F.struct(F.lit(r["product"]).alias("product"), F.lit(float(r["pos"])).alias("pos")) for r in sizes]))
    both = F.coalesce(F.try_element_at("with", F.col("p.product")), F.lit(0))
    spread = F.col("p.pos") * (n - F.col("p.pos")) * F.col("df") * (n - F.col("df"))
    score = F.when(spread > 0, F.pow(both * float(n) - F.col("p.pos") * F.col("df"), 2) / spread).otherwise(0.0)
    ranked = counts.select("term", "df", "with", products.alias("p")).select("term", "df", "p.product", score.alias("score"))
    order = Window.partitionBy("product").orderBy(F.desc("score"), F.desc("df"), "term")
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    found = {r["product"]: [] for r in sizes}
    for row in best.orderBy("product", "rank").collect():
        found[row["product"]].append(row["term"])
    return found


def train_product_models(labelled: DataFrame, top_terms: int = 10):
    """One model per product type seen in ``labelled`` (``url, description, labels``).

    Each product keeps its :func:`telling_terms` and fits a class-weighted Bernoulli
    naive Bayes on them, so the few telling words outweigh the rest of the prose.
    Returns ``(featurizer, {product: (selector, model)})``.
    """
    pages = materialize(_terms().transform(labelled.withColumn("_text", F.coalesce("description", F.lit("")))).select("labels", "_terms"))
    chosen = telling_terms(pages, top_terms)
    vocabulary = sorted({term for terms in chosen.values() for term in terms})
    if not vocabulary:
        return _terms(), {}
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_terms", outputCol="features")
    vectorizer.setBinary(True).setMinTF(1.0)
    feats = materialize(vectorizer.transform(pages).select("labels", "features"))
    n = feats.count()
    models = {}
    for product, terms in chosen.items():
        has = F.array_contains("labels", product)
        pos = feats.where(has).count()
        train = feats.withColumn("label", has.cast("double")).withColumn(
            "weight",
            F.when(F.col("label") == 1, F.lit(n / (2.0 * pos))).otherwise(F.lit(n / (2.0 * max(n - pos, 1)))),
        )
        selector = VectorSlicer(inputCol="features", outputCol="_selected", indices=sorted(map(vocabulary.index, terms)))
        model = NaiveBayes(featuresCol="_selected", weightCol="weight", modelType="bernoulli").fit(
            selector.transform(train)
        )
        models[product] = (selector, model)
    return PipelineModel([*_terms().stages, vectorizer]), models


def score_products(featurizer, models, rows: DataFrame) -> DataFrame:
    """``url, product, probability, predicted`` for every row and product."""
    if not models:
        return rows.sparkSession.createDataFrame([], "url string, product string, probability double, predicted boolean")
    feats = materialize(
        featurizer.transform(rows.withColumn("_text", F.coalesce("description", F.lit("")))).select("url", "features")
    )
    scored = None
    for product, (selector, model) in models.items():
        part = model.transform(selector.transform(feats)).select(
            "url", F.lit(product).alias("product"),
            vector_to_array(F.col("probability"))[1].alias("probability"),
        )
        scored = part if scored is None else scored.unionByName(part)
    return scored.withColumn("predicted", F.col("probability") >= 0.5)


def labelled_pages(details: DataFrame) -> DataFrame:
    return details.where(F.col("products").isNotNull()).select(
        "url", "description", F.array_distinct("products").alias("labels")
    )


def product_shares(labelled: DataFrame, rows: DataFrame) -> DataFrame:
    """The columns of :func:`score_products` with each product's share of the labelled pages as
    its probability, for training pages whose texts tell nothing."""
    n = labelled.count()
    sizes = labelled.select(F.explode(F.array_compact("labels")).alias("product")).groupBy("product").count().collect()
    each = [F.struct(F.lit(r["product"]).alias("product"), F.lit(r["count"] / n).alias("probability")) for r in sizes]
    each = F.array(*each).cast("array<struct<product:string,probability:double>>")
    return rows.select("url", F.explode(each).alias("p")).select("url", "p.*", (F.col("p.probability") >= 0.5).alias("predicted"))


def product_type_classifier(details: DataFrame) -> DataFrame:
    """Train on pages with product tags; predict every type for pages without."""
    labelled, rest = labelled_pages(details), details.where(F.col("products").isNull())
    featurizer, models = train_product_models(labelled)
    return score_products(featurizer, models, rest) if models else product_shares(labelled, rest)
