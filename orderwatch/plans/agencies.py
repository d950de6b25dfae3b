"""The deposit insurer's and the currency office's exports: scope, amounts, documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.config import CUTOFF_DATE, INDIVIDUAL_PARTY_TYPES
from orderwatch.functions.dates import parse_mdy
from orderwatch.functions.money import AMOUNT_TYPE, parse_amount_text
from orderwatch.functions.text import strip_ws
from orderwatch.functions.sql_fragments import CUTOFF, amount, is_individual as is_individual_sql, mdy, na, strip
from orderwatch.sources.exports import SCAN_AGENCY_EXPORTS_SQL


def docket_key(col):
    """Docket numbers compare trimmed and upper-cased."""
    return F.upper(strip_ws(col))


def is_individual(party_type, types=INDIVIDUAL_PARTY_TYPES):
    """True for orders to people; a null party type is not an individual."""
    return F.coalesce(F.lower(strip_ws(party_type)).isin(*types), F.lit(False))


def filter_export_dates(exports: DataFrame, cutoff: str = CUTOFF_DATE) -> DataFrame:
    """Common-column export rows dated on or after ``cutoff``, with ``action_date``."""
    dated = exports.withColumn("action_date", parse_mdy(F.col("date_text")))
    return dated.where(F.col("action_date") >= F.lit(cutoff).cast("date"))


def exclude_individuals(exports: DataFrame, types=INDIVIDUAL_PARTY_TYPES) -> DataFrame:
    return exports.where(~is_individual(F.col("party_type"), types))


def with_penalty(exports: DataFrame, amount: str = "amount_text") -> DataFrame:
    return exports.withColumn("penalty", parse_amount_text(F.col(amount)))


def filter_positive_penalty(exports: DataFrame) -> DataFrame:
    return exports.where(F.col("penalty") > 0)


def link_order_documents(actions: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per action and distinct document URL (least type per URL); an
    action without documents keeps one row with nulls.

    Documents are reduced per (docket key, URL) before the join, so repeated
    index rows never multiply the action rows.
    """
    docs = (
        documents.where(F.col("document_url").isNotNull())
        .groupBy(docket_key(F.col("docket_number")).alias("_key"), "document_url")
        .agg(F.min("document_type").alias("document_type"))
    )
    return actions.withColumn("_key", docket_key(F.col("docket_number"))).join(docs, "_key", "left").drop("_key")


def document_lists(actions: DataFrame, documents: DataFrame) -> DataFrame:
    """``document_urls``: each action's distinct document URLs, sorted; empty when none."""
    docs = (
        documents.where(F.col("document_url").isNotNull())
        .select(docket_key(F.col("docket_number")).alias("_key"), "document_url")
        .distinct()
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list("document_url")).alias("document_urls"))
    )
    return (
        actions.withColumn("_key", docket_key(F.col("docket_number")))
        .join(docs, "_key", "left")
        .withColumn("document_urls", F.coalesce("document_urls", F.array().cast("array<string>")))
        .drop("_key")
    )


def fdic_docket_conflicts(fdic: DataFrame) -> DataFrame:
    """Dockets with more than one row: row count, distinct rows, parsed amounts."""
    cols = fdic.columns
    per_row = fdic.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("docket_number")
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.array_sort(F.collect_set(parse_amount_text(F.col("cmp_amount")))).cast(
                f"array<{AMOUNT_TYPE}>"
            ).alias("amounts"),
        )
        .where(F.col("rows") > 1)
    )


def fdic_in_scope(fdic: DataFrame, cutoff: str = CUTOFF_DATE) -> DataFrame:
    """Distinct export rows issued since the cutoff to institutions, with ``penalty``
    (positive or not)."""
    rows = fdic.distinct()
    dated = rows.withColumn("issued", parse_mdy(F.col("issued_date")))
    kept = dated.where(F.col("issued") >= F.lit(cutoff).cast("date")).where(
        ~is_individual(F.col("respondent_type"), ("individual",))
    )
    return kept.select(
        "docket_number", "respondent", F.col("issued").alias("issued_date"), "order_type",
        parse_amount_text(F.col("cmp_amount")).alias("penalty"), "file_url",
    )


def fdic_scope_report(fdic: DataFrame, cutoff: str = CUTOFF_DATE) -> DataFrame:
    return filter_positive_penalty(fdic_in_scope(fdic, cutoff))


def occ_in_scope(occ: DataFrame, documents: DataFrame, cutoff: str = CUTOFF_DATE) -> DataFrame:
    dated = occ.withColumn("start", parse_mdy(F.col("start_date")))
    kept = dated.where(F.col("start") >= F.lit(cutoff).cast("date")).where(~is_individual(F.col("party_type")))
    actions = kept.select(
        "docket_number", "institution", F.col("start").alias("start_date"), "action_type",
        parse_amount_text(F.col("amount")).alias("penalty"),
    )
    return document_lists(actions, documents)


def occ_scope_report(occ: DataFrame, documents: DataFrame, cutoff: str = CUTOFF_DATE) -> DataFrame:
    return filter_positive_penalty(occ_in_scope(occ, documents, cutoff))


# Plain SQL versions of the export jobs, over the tables by name.
_EXPORTS = "(" + SCAN_AGENCY_EXPORTS_SQL + ")"

FILTER_EXPORT_DATES_SQL = f"""
SELECT regulator, docket_number, action_date FROM (
  SELECT regulator, docket_number, {mdy("date_text")} AS action_date FROM {_EXPORTS}
) WHERE action_date >= {CUTOFF}
"""

EXCLUDE_INDIVIDUALS_SQL = f"""
SELECT regulator, docket_number, institution, party_type FROM {_EXPORTS}
WHERE NOT {is_individual_sql("party_type")}
"""

FILTER_POSITIVE_PENALTY_SQL = f"""
SELECT regulator, docket_number, penalty FROM (
  SELECT regulator, docket_number, {amount("amount_text")} AS penalty FROM {_EXPORTS}
) WHERE penalty > 0
"""

LINK_ORDER_DOCUMENTS_SQL = f"""
WITH docs AS (
  SELECT upper({strip("docket_number")}) AS k, document_url, min(document_type) AS document_type
  FROM occ_documents WHERE document_url IS NOT NULL GROUP BY 1, 2
)
SELECT o.docket_number, d.document_url, d.document_type
FROM occ_export o LEFT JOIN docs d ON upper({strip("o.docket_number")}) = d.k
"""

FDIC_DOCKET_CONFLICTS_SQL = f"""
SELECT docket_number,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (docket_number, respondent, respondent_type, affiliated_bank, city, state,
                            issued_date, order_type, cmp_amount, file_url)) AS BIGINT) AS distinct_rows,
       coalesce(list_sort(list_distinct(list(penalty) FILTER (WHERE penalty IS NOT NULL))),
                CAST([] AS DECIMAL(38,5)[])) AS amounts
FROM (SELECT *, {amount("cmp_amount")} AS penalty FROM fdic_export)
GROUP BY docket_number HAVING count(*) > 1
"""

FDIC_SCOPE_REPORT_SQL = f"""
SELECT docket_number, respondent, issued AS issued_date, order_type, penalty, file_url FROM (
  SELECT docket_number, respondent, respondent_type, order_type, file_url,
         {mdy("issued_date")} AS issued, {amount("cmp_amount")} AS penalty
  FROM (SELECT DISTINCT * FROM fdic_export)
)
WHERE issued >= {CUTOFF} AND NOT {is_individual_sql("respondent_type", ("individual",))} AND penalty > 0
"""

OCC_SCOPE_REPORT_SQL = f"""
WITH docs AS (
  SELECT upper({strip("docket_number")}) AS k, list_sort(list(DISTINCT document_url)) AS urls
  FROM occ_documents WHERE document_url IS NOT NULL GROUP BY 1
), acts AS (
  SELECT docket_number, institution, {mdy("start_date")} AS start, action_type, party_type,
         {amount("amount")} AS penalty
  FROM occ_export
)
SELECT a.docket_number, a.institution, a.start AS start_date, a.action_type, a.penalty,
       coalesce(d.urls, CAST([] AS VARCHAR[])) AS document_urls
FROM acts a LEFT JOIN docs d ON upper({strip("a.docket_number")}) = d.k
WHERE a.start >= {CUTOFF} AND NOT {is_individual_sql("a.party_type")} AND a.penalty > 0
"""
