"""What the order documents themselves say: product types, penalties and redress.

Documents are read page by page, and a page may be read more than once.  A document's
text is put together once, only for the documents that some order in scope names, and
orders meet texts through narrow links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.config import ATTACHMENT_CHECK
from orderwatch.functions.money import format_amount, parse_amount
from orderwatch.functions.text import WS, strip_ws, text_chunks
from orderwatch.operators.attribution import attribute_amounts, computed_once
from orderwatch.operators.press import first_penalty_amount
from orderwatch.plans.products import match_terms
from orderwatch.session import materialize

ORDER_KEYS = ("regulator", "source_id")


def document_texts(readings: DataFrame) -> DataFrame:
    """``document_url, text`` for every document with a readable page.

    The latest reading with text counts for each page; pages follow each other in
    order, and every run of white space becomes one space.
    """
    pages = (
        readings.where(F.col("text").isNotNull())
        .groupBy("document_url", "page_no").agg(F.max_by("text", "text_key").alias("text"))
    )
    ordered = F.array_sort(F.collect_list(F.struct("page_no", "text")))
    whole = F.array_join(F.transform(ordered, lambda page: page["text"]), " ")
    return pages.groupBy("document_url").agg(F.regexp_replace(whole, f"(?U){WS}+", " ").alias("text"))


def attached_documents(readings: DataFrame) -> DataFrame:
    """``url, document_url``: the distinct documents attached to each press release."""
    return readings.where(F.col("linked_from").isNotNull()).select(F.col("linked_from").alias("url"), "document_url").distinct()


def order_documents(register: DataFrame, fdic_scope: DataFrame, occ_scope: DataFrame, readings: DataFrame) -> DataFrame:
    """``regulator, source_id, institution, document_url``, distinct: the documents of each
    order in scope; an order without documents keeps a row with a null link."""
    frb = register.join(attached_documents(readings), "url", "left").select(
        F.lit("FRB").alias("regulator"), F.col("row_no").cast("string").alias("source_id"),
        F.col("banking_organization").alias("institution"), "document_url",
    )
    fdic = fdic_scope.select(
        F.lit("FDIC").alias("regulator"), F.col("docket_number").alias("source_id"),
        F.col("respondent").alias("institution"), F.col("file_url").alias("document_url"),
    )
    occ = occ_scope.select(
        F.lit("OCC").alias("regulator"), F.col("docket_number").alias("source_id"), "institution",
        F.explode_outer("document_urls").alias("document_url"),
    )
    return frb.unionByName(fdic).unionByName(occ).distinct()


def _texts_of(links: DataFrame, readings: DataFrame) -> DataFrame:
    """Texts of the documents that ``links`` names, and of no others."""
    return document_texts(readings.join(links.select("document_url").distinct(), "document_url", "left_semi"))


def order_text_product_types(links: DataFrame, readings: DataFrame, terms: DataFrame) -> DataFrame:
    """``regulator, source_id, documents, products``: per order, its documents with text
    and the sorted distinct products whose terms one of them holds."""
    links = materialize(links.select(*ORDER_KEYS, "document_url").distinct())
    texts = materialize(_texts_of(links, readings))
    # Terms are looked up once per document, however many orders name it.
    found = match_terms(texts, terms, "text", "document_url").groupBy("document_url").agg(F.collect_set("product").alias("_found"))
    read = texts.select("document_url", F.lit(1).alias("_read")).join(found, "document_url", "left")
    return links.join(read, "document_url", "left").groupBy(*ORDER_KEYS).agg(
        F.count("_read").alias("documents"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_found")))).alias("products"),
    )


def order_text_amounts(links: DataFrame, readings: DataFrame) -> DataFrame:
    """``regulator, source_id, institution, document_url, penalty, redress``: the amounts
    that each document with text ties to the order's institution.

    An order without an institution name has no amounts.
    """
    links = materialize(links)
    named = links.join(_texts_of(links, readings), "document_url").withColumn(
        "_name", F.when(strip_ws(F.col("institution")) != "", F.col("institution"))
    )
    return attribute_amounts(named, "text", "_name").select(
        *ORDER_KEYS, "institution", "document_url",
        parse_amount(F.col("penalty")).alias("penalty"), parse_amount(F.col("redress")).alias("redress"),
    )


def attachment_penalties(report: DataFrame, readings: DataFrame) -> DataFrame:
    """``row_no, attachments, document_url, civil_money_penalty`` for the reserve board's
    orders whose penalty has to be looked up in the attachments.

    The first attachment, by its link, that states a penalty settles the order; without
    one the order stays marked.
    """
    rows = materialize(report.where(F.col("civil_money_penalty") == ATTACHMENT_CHECK).select("row_no", "url"))
    attached = attached_documents(readings).join(rows.select("url").distinct(), "url", "left_semi")
    texts = computed_once(_texts_of(attached, readings).withColumn("_chunks", text_chunks(F.col("text"))))
    amounts = texts.select(
        "document_url", first_penalty_amount(F.col("text"), F.col("_chunks")).alias("_amount")
    ).where(F.col("_amount").isNotNull())
    # One row per press release, so releases that many orders link to are settled once.
    settled = attached.join(amounts, "document_url", "left").groupBy("url").agg(
        F.count(F.lit(1)).alias("attachments"),
        F.min(F.when(F.col("_amount").isNotNull(), F.struct("document_url", "_amount"))).alias("_first"),
    )
    return rows.join(settled, "url", "left").select(
        "row_no", F.coalesce("attachments", F.lit(0)).cast("bigint").alias("attachments"),
        F.col("_first.document_url").alias("document_url"),
        F.coalesce(format_amount(parse_amount(F.col("_first._amount"))), F.lit(ATTACHMENT_CHECK)).alias("civil_money_penalty"),
    )
