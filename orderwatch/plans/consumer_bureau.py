"""The consumer bureau's order report, from stored listing and order pages.

Plan: reduce fetches to the latest snapshot per URL; read the listing pages to
find the in-scope order links; parse each linked order page once for all its
fields; attribute penalty and redress from its lead paragraph; join the fields
back to the links, keeping every link row; display and flatten at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.config import CONSUMER_BUREAU, LISTING_CUTOFF
from orderwatch.functions.money import format_amount, parse_amount
from orderwatch.operators.attribution import attribute_amounts
from orderwatch.operators.detail import ALL_FIELDS, detail_fields
from orderwatch.operators.listing import order_links, parse_listing_pages
from orderwatch.session import materialize
from orderwatch.sources.pages import is_detail_url, latest_snapshots

ARRAY_FIELDS = ("forum", "court", "docket_number", "initial_filing_date", "status", "products")
REPORT_COLUMNS = (
    "ordinal", "link", "institution", "forum", "court", "docket_number", "initial_filing_date",
    "status", "products", "description", "civil_money_penalty", "redress_amount", "issues",
)
#: Report fields that a user may leave out.
OPTIONAL_FIELDS = (*ARRAY_FIELDS, "description", "civil_money_penalty", "redress_amount")


def detail_snapshots(fetches: DataFrame, site=CONSUMER_BUREAU) -> DataFrame:
    return latest_snapshots(fetches.where(is_detail_url(site=site)))


def order_details_from_snapshots(snapshots: DataFrame, fields=ALL_FIELDS, amounts: bool = True) -> DataFrame:
    """One row per order page: the chosen detail fields, penalty and redress
    (display text) and ``issues``.

    ``fields`` picks the detail fields (institution is always there); with
    ``amounts`` off, no attribution is done.  A page without its heading or
    lead paragraph keeps its row with those fields null and an issue code.
    """
    need = tuple(fields) + (("description",) if amounts and "description" not in fields else ())
    details = detail_fields(snapshots, need)
    if amounts:
        details = attribute_amounts(details)
        details = details.withColumn("civil_money_penalty", format_amount(parse_amount(F.col("penalty")))).withColumn(
            "redress_amount", format_amount(parse_amount(F.col("redress")))
        ).drop("penalty", "redress")
    issues = F.filter(
        F.array(
            F.when(F.col("institution").isNull(), F.lit("no_institution")),
            F.when(F.col("description").isNull(), F.lit("no_description")) if "description" in need else F.lit(None),
        ),
        lambda x: x.isNotNull(),
    ).cast("array<string>")
    out = details.withColumn("issues", issues)
    cols = ["url", "institution"] + [f for f in fields if f != "institution"]
    if amounts:
        cols += ["civil_money_penalty", "redress_amount"]
    return out.select(*cols, "issues")


def order_details(fetches: DataFrame, fields=ALL_FIELDS, site=CONSUMER_BUREAU) -> DataFrame:
    return order_details_from_snapshots(detail_snapshots(fetches, site), fields)


def flatten_lists(df: DataFrame, columns=ARRAY_FIELDS) -> DataFrame:
    """Join list columns with ``', '``; an empty list gives ``''``, null stays null."""
    return df.select(
        *[F.array_join(F.col(c), ", ").alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def consumer_bureau_rows(
    fetches: DataFrame, site=CONSUMER_BUREAU, cutoff: str = LISTING_CUTOFF, fields=ALL_FIELDS, amounts: bool = True
) -> DataFrame:
    """Report rows with list fields still as arrays, plus the entry's ``date_raw``.

    ``fetches`` is scanned for the listing and for the order pages; only order
    pages that some in-scope link points to are parsed.
    """
    parsed_listing = materialize(parse_listing_pages(fetches, site))
    # The in-scope links (one row per listing entry) feed two branches.
    links = materialize(order_links(fetches, site, cutoff, parsed=parsed_listing))
    wanted = links.select(F.col("link").alias("url")).distinct()
    # Drop fetches of unlinked pages before the snapshot shuffle.
    snaps = latest_snapshots(fetches.where(is_detail_url(site=site)).join(wanted, "url", "left_semi"))
    details = order_details_from_snapshots(snaps, fields, amounts).withColumn("_found", F.lit(True))
    joined = links.join(details, links["link"] == details["url"], "left").drop("url")
    return joined.withColumn(
        "issues",
        F.when(F.col("_found").isNull(), F.array(F.lit("page_missing"))).otherwise(F.col("issues")),
    ).drop("_found")


def consumer_bureau_report(fetches: DataFrame, site=CONSUMER_BUREAU, cutoff: str = LISTING_CUTOFF) -> DataFrame:
    """The report: one row per in-scope listing link, list fields joined by ``', '``."""
    rows = consumer_bureau_rows(fetches, site, cutoff)
    return flatten_lists(rows.select(*REPORT_COLUMNS))


def select_fields(fetches: DataFrame, fields, site=CONSUMER_BUREAU, cutoff: str = LISTING_CUTOFF) -> DataFrame:
    """The report with only the chosen ones of ``OPTIONAL_FIELDS``, in that order, after
    ordinal, link and institution.

    Rows and values are those of the full report.  Only what the choice needs is parsed:
    amounts are looked for in the description even when it isn't shown.
    """
    unknown = set(fields) - set(OPTIONAL_FIELDS)
    if unknown:
        raise ValueError(f"no such report fields: {sorted(unknown)}")
    details = tuple(f for f in ALL_FIELDS if f in fields)
    amounts = "civil_money_penalty" in fields or "redress_amount" in fields
    rows = consumer_bureau_rows(fetches, site, cutoff, details, amounts)
    return flatten_lists(rows.select("ordinal", "link", "institution", *[f for f in OPTIONAL_FIELDS if f in fields]))
