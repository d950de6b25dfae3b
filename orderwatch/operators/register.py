"""Cleaning and scoping steps for the reserve board's register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.config import CUTOFF_DATE, RESERVE_BOARD
from orderwatch.functions.dates import parse_mdy
from orderwatch.functions.links import complete_root_relative
from orderwatch.operators.press import is_penalty_action
from orderwatch.sources.register import PERSONAL_COLUMNS, REGISTER_COLUMNS, null_na_tokens
from orderwatch.functions.sql_fragments import CUTOFF, mdy
from orderwatch.sources.register import SCAN_REGISTER_SQL


def drop_register_columns(register: DataFrame, columns=PERSONAL_COLUMNS) -> DataFrame:
    """The register without the personal and note columns; absent ones are ignored."""
    return register.drop(*[c for c in columns if c in register.columns])


def parse_register_dates(register: DataFrame, columns=("effective_date",)) -> DataFrame:
    """Replace date text columns by typed dates; invalid text becomes null."""
    return register.select(
        *[parse_mdy(F.col(c)).alias(c) if c in columns else F.col(c) for c in register.columns]
    )


def filter_effective_since(register: DataFrame, cutoff: str = CUTOFF_DATE) -> DataFrame:
    """Rows effective on or after ``cutoff`` (inclusive); null dates drop out.
    Expects ``effective_date`` already typed."""
    return register.where(F.col("effective_date") >= F.lit(cutoff).cast("date"))


def filter_has_organization(register: DataFrame) -> DataFrame:
    return register.where(F.col("banking_organization").isNotNull())


def complete_register_urls(register: DataFrame, site=RESERVE_BOARD) -> DataFrame:
    return register.withColumn("url", complete_root_relative(F.col("url"), site.root))


def flag_penalty_action(register: DataFrame) -> DataFrame:
    return register.withColumn("is_penalty", is_penalty_action(F.col("action")))


def in_scope_register(register: DataFrame, cutoff: str = CUTOFF_DATE, site=RESERVE_BOARD) -> DataFrame:
    """Typed, dated on or after the cutoff, naming an organization, links completed."""
    typed = parse_register_dates(drop_register_columns(register))
    return complete_register_urls(filter_has_organization(filter_effective_since(typed, cutoff)), site)


def register_ingest(register: DataFrame):
    """Typed register rows and a quarantine of rows with an unusable effective date.

    ``register`` is the table as downloaded.  Returns ``(rows, quarantine)``.
    ``rows`` has missing-value tokens as nulls and both dates typed; the quarantine
    keeps the row number, the date text as it was written and a reason.
    """
    texts = [c for c in REGISTER_COLUMNS if c != "row_no"]
    clean = null_na_tokens(register.withColumn("_raw", F.col("effective_date")), texts)
    typed = clean.withColumn("_effective", parse_mdy(F.col("effective_date"))).withColumn(
        "_termination", parse_mdy(F.col("termination_date"))
    )
    rows = typed.where(F.col("_effective").isNotNull()).withColumn(
        "effective_date", F.col("_effective")
    ).withColumn("termination_date", F.col("_termination")).drop("_effective", "_termination", "_raw")
    quarantine = typed.where(F.col("_effective").isNull()).select(
        "row_no",
        F.col("_raw").alias("raw_effective_date"),
        F.when(F.col("effective_date").isNull(), F.lit("missing_effective_date"))
        .otherwise(F.lit("unparsable_effective_date"))
        .alias("reason"),
    )
    return rows, quarantine


# Plain SQL versions of the register steps, over ``fed_register``.
_CLEAN = "(" + SCAN_REGISTER_SQL + ")"

DROP_REGISTER_COLUMNS_SQL = f"""
SELECT row_no, effective_date, banking_organization, action, url, termination_date FROM {_CLEAN}
"""

PARSE_REGISTER_DATES_SQL = f"""SELECT row_no, {mdy("effective_date")} AS effective_date FROM {_CLEAN}"""

FILTER_EFFECTIVE_SINCE_SQL = f"""
SELECT row_no, effective_date FROM ({PARSE_REGISTER_DATES_SQL}) WHERE effective_date >= {CUTOFF}
"""

FILTER_HAS_ORGANIZATION_SQL = f"""
SELECT row_no, banking_organization FROM {_CLEAN} WHERE banking_organization IS NOT NULL
"""

FLAG_PENALTY_ACTION_SQL = f"""
SELECT row_no, coalesce(contains(lower(action), 'civil money penalty'), false) AS is_penalty FROM {_CLEAN}
"""

REGISTER_INGEST_SQL = f"""
SELECT * FROM (
  SELECT row_no, {mdy("effective_date")} AS effective_date, banking_organization, individual,
         individual_affiliation, name, action, url, note, {mdy("termination_date")} AS termination_date
  FROM {_CLEAN}
) WHERE effective_date IS NOT NULL
"""
