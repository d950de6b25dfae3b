"""The reserve board's enforcement register (a CSV download, all strings)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.config import NA_TOKENS
from orderwatch.functions.sql_fragments import na

REGISTER_COLUMNS = (
    "row_no", "effective_date", "banking_organization", "individual", "individual_affiliation",
    "name", "action", "url", "note", "termination_date",
)
# Columns the reports read; a register without them is rejected.
REQUIRED_COLUMNS = ("effective_date", "banking_organization", "action", "url")
PERSONAL_COLUMNS = ("individual", "individual_affiliation", "name", "note")


def normalize_header(name: str) -> str:
    """``'Effective Date'`` and ``'effective_date'`` name the same column."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def null_na_tokens(df: DataFrame, columns=None, tokens=NA_TOKENS) -> DataFrame:
    """Every string value exactly equal to a missing-value token becomes null."""
    columns = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    na = F.array(*[F.lit(t) for t in tokens])
    return df.select(
        *[
            F.when(~F.array_contains(na, F.col(c)), F.col(c)).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def validate_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"register lacks columns {missing}; it has {df.columns}")
    return df


def scan_register(spark: SparkSession, path: str, row_number_column: str = "row_no") -> DataFrame:
    """Read a register CSV with a header, every column as a string.

    Quoted fields may span lines and doubled quotes escape a quote, which makes
    each file one split; registers are small.  Headers are normalised to
    snake case, missing-value tokens become null, and the row number column (if
    the file has one) becomes ``bigint``; otherwise rows are numbered in file order.
    """
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    df = raw.toDF(*[normalize_header(c) for c in raw.columns])
    validate_columns(df)
    df = null_na_tokens(df)
    if row_number_column in df.columns:
        df = df.withColumn(row_number_column, F.col(row_number_column).try_cast("bigint"))
    else:
        df = df.withColumn(row_number_column, F.monotonically_increasing_id() + 1)
    return df


def _register_select(columns=REGISTER_COLUMNS) -> str:
    return ", ".join("row_no" if c == "row_no" else f"{na(c)} AS {c}" for c in columns)


# The register with missing-value tokens as NULL, in plain SQL.
SCAN_REGISTER_SQL = f"SELECT {_register_select()} FROM fed_register"
