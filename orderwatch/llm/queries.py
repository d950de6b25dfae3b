"""Corpus jobs over a folder of tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm import language, mixing, neardup, packing, pieces, quality, sharding, token_counts, vectors, warc
from orderwatch.llm.html_text import page_text
from orderwatch.session import work_dir

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents that were labelled good and not toxic."""
    return _table(spark, folder, "labels").where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that sources reach their target weights."""
    docs = _table(spark, folder, "documents")
    return mixing.mix(docs, mixing.quality_weight(F.col("text")))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC archives and read back, equal pages as revisits."""
    path = work_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path, "2024-01-01T00:00:00Z")
    return warc.read_archives(spark, path, payloads=False).select(
        F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"), "problem",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible shuffle of all documents into shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(rows, SHARDS, "doc_id", "text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return neardup.near_duplicates(_table(spark, folder, "documents"), width=4)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return _table(spark, folder, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, related ones together."""
    return packing.pack(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and nearly the same direction."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", token_counts.count_tokens(docs, F.col("text")).alias("found")).select("doc_id", "found.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, likelihood score and verdict for every document."""
    return quality.score_quality(_table(spark, folder, "documents"), trusted_documents(spark, folder))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they give back, as counts and digests."""
    ids = pieces.encode(_table(spark, folder, "documents"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(pieces.decode(ids, F.col("ids")), 256).alias("decoded_sha256"),
    )
