"""The deposit insurer's and the currency office's order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.sources.register import normalize_header

COMMON_COLUMNS = (
    "regulator", "docket_number", "institution", "party_type", "date_text", "amount_text", "document_url",
)

# Each agency's export columns mapped to the common names (None: no such column).
FDIC_MAPPING = {
    "docket_number": "docket_number",
    "institution": "respondent",
    "party_type": "respondent_type",
    "date_text": "issued_date",
    "amount_text": "cmp_amount",
    "document_url": "file_url",
}
OCC_MAPPING = {
    "docket_number": "docket_number",
    "institution": "institution",
    "party_type": "party_type",
    "date_text": "start_date",
    "amount_text": "amount",
    "document_url": None,
}


def map_export(df: DataFrame, regulator: str, mapping: dict) -> DataFrame:
    """An export in the common columns; values are unchanged."""
    return df.select(
        F.lit(regulator).alias("regulator"),
        *[
            (F.col(src) if src else F.lit(None).cast("string")).alias(name)
            for name, src in mapping.items()
        ],
    )


def scan_agency_exports(fdic: DataFrame, occ: DataFrame) -> DataFrame:
    """Both exports in one table with common column names, every row kept."""
    return map_export(fdic, "FDIC", FDIC_MAPPING).unionByName(map_export(occ, "OCC", OCC_MAPPING))


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """An export downloaded as CSV with a header: all strings, headers in snake case."""
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .csv(path)
    )
    return raw.toDF(*[normalize_header(c) for c in raw.columns])


# The same table in plain SQL over the two export tables.
SCAN_AGENCY_EXPORTS_SQL = """
SELECT 'FDIC' AS regulator, docket_number, respondent AS institution, respondent_type AS party_type,
       issued_date AS date_text, cmp_amount AS amount_text, file_url AS document_url
FROM fdic_export
UNION ALL
SELECT 'OCC' AS regulator, docket_number, institution, party_type,
       start_date AS date_text, amount AS amount_text, CAST(NULL AS VARCHAR) AS document_url
FROM occ_export
"""
