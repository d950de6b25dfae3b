"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm import language, mixing, neardup, packing, quality
from orderwatch.llm.common import stored
from orderwatch.llm.queries import trusted_documents


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text statistics and read like trusted ones."""
    return quality.keep_good(docs, trusted_documents(spark, folder))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that is recognised with confidence."""
    model = language.train(docs)
    return docs.where(language.identify(F.col("text"), docs, model)["accepted"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates, that of the least id; rows may repeat an id or have none."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = stored(neardup.near_duplicates(rows, "_row").select("_row", "component_id"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_first")).select("_first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; repeats are repeated rows."""
    mixed = mixing.mix(docs, mixing.quality_weight(F.col("text")))
    copies = mixed.groupBy(F.col("doc_id").alias("_mixed")).agg(F.max("copies").cast("int").alias("_copies")).where(F.col("_copies") > 0)
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_mixed"]))
    return taken.withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 4,096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("language ID", identify_language),
    ("MinHash near-dedup", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
