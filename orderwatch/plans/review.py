"""Review work across regulators.

- Product types of the reserve board's, deposit insurer's and currency office's
  orders, from the same term dictionary the consumer bureau's descriptions use,
  so a remediation review can sort all four regulators' orders by product.
- Press-release penalties checked against the amounts the agencies' exports
  state for the same institution and month.
- The queue of in-scope orders that still need a person to look at them,
  largest penalty first.

Every step is a join, aggregation or sort on Spark; the per-group sides of the
amount check are reduced to one row per institution and month before they are
joined, so a firm with many orders never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.config import ATTACHMENT_CHECK, CUTOFF_DATE, INDIVIDUAL_PARTY_TYPES
from orderwatch.functions.dates import iso_date_part, parse_mdy
from orderwatch.functions.money import AMOUNT_TYPE, parse_amount, parse_amount_text
from orderwatch.functions.names import clean_name
from orderwatch.functions.text import strip_ws
from orderwatch.plans.agencies import is_individual
from orderwatch.plans.products import match_terms
from orderwatch.plans.union import distinct_orders
from orderwatch.session import materialize

ORDER_KEYS = ("regulator", "source_id")


def _empty():
    return F.array().cast("array<string>")


def institution_key(name):
    """Lower-cased cleaned name (commas and company suffixes dropped): the form
    two sources' spellings of one firm share."""
    return F.lower(clean_name(strip_ws(name)))


# -- product types -----------------------------------------------------------------

def order_texts(frb_rows: DataFrame, fdic_scope: DataFrame, occ_scope: DataFrame) -> DataFrame:
    """``regulator, source_id, institution, text``: the text each order's product
    types are read from.  Reserve board rows use the action, press title and
    press body; the exports only have their order or action type."""
    frb = frb_rows.select(
        F.lit("FRB").alias("regulator"), F.col("row_no").cast("string").alias("source_id"),
        F.col("banking_organization").alias("institution"),
        F.concat_ws("\n", "action", "press_title", "description").alias("text"),
    )
    fdic = fdic_scope.select(
        F.lit("FDIC").alias("regulator"), F.col("docket_number").alias("source_id"),
        F.col("respondent").alias("institution"), F.col("order_type").alias("text"),
    )
    occ = occ_scope.select(
        F.lit("OCC").alias("regulator"), F.col("docket_number").alias("source_id"),
        "institution", F.col("action_type").alias("text"),
    )
    return frb.unionByName(fdic).unionByName(occ)


def press_product_types(frb_rows: DataFrame, fdic_scope: DataFrame, occ_scope: DataFrame, terms: DataFrame) -> DataFrame:
    """``regulator, source_id, institution, products``: one row per in-scope order
    of the three regulators, with the sorted distinct products whose terms its
    text holds (empty when none).  A docket exported more than once is one order:
    its texts' products are merged and its least institution spelling kept."""
    # The texts feed the matches and the list of orders; checkpoint them so each
    # press page is parsed once.
    texts = materialize(order_texts(frb_rows, fdic_scope, occ_scope))
    orders = texts.groupBy(*ORDER_KEYS).agg(F.min("institution").alias("institution"))
    hits = (
        match_terms(texts, terms, text="text", key=list(ORDER_KEYS))
        .groupBy(*ORDER_KEYS)
        .agg(F.collect_set("product").alias("_p"))
    )
    return orders.join(hits, list(ORDER_KEYS), "left").select(
        *ORDER_KEYS, "institution", F.array_sort(F.coalesce("_p", _empty())).alias("products")
    )


# -- press penalties against export amounts ---------------------------------------------

def _per_institution_month(df: DataFrame, name: str, date: str, amount: str, prefix: str, extra=()) -> DataFrame:
    keyed = df.select(
        institution_key(F.col(name)).alias("institution_key"),
        F.trunc(F.col(date), "month").alias("month"),
        F.col(name).alias("_name"),
        F.col(amount).cast(AMOUNT_TYPE).alias("_amount"),
        *extra,
    ).where((F.col("institution_key") != "") & F.col("month").isNotNull() & (F.col("_amount") > 0))
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias(f"{prefix}_orders"),
        F.sum("_amount").cast(AMOUNT_TYPE).alias(f"{prefix}_penalty"),
        F.min(strip_ws(F.col("_name"))).alias(f"{prefix}_institution"),
    ]
    if extra:
        aggs.append(F.array_sort(F.collect_set("regulator")).alias("regulators"))
    return keyed.groupBy("institution_key", "month").agg(*aggs)


def penalty_vs_register_amounts(frb_rows: DataFrame, fdic_scope: DataFrame, occ_scope: DataFrame) -> DataFrame:
    """Per institution and month present on both sides: the reserve board's
    press-release penalties (total and count) and the positive penalties the
    deposit insurer's and currency office's exports state, with ``agrees`` true
    when the totals are equal and ``difference`` the press total minus the
    export total.

    Only stated amounts take part: press rows whose penalty is a number above
    zero (not a review flag) and export orders with a positive amount; a docket
    exported several times is one order with its greatest amount.  Each side
    is summed per institution key and month before the join, so the join is one
    row against one row.
    """
    press = _per_institution_month(
        frb_rows.select(
            "banking_organization", "effective_date",
            parse_amount(F.col("civil_money_penalty")).alias("penalty"),
        ),
        "banking_organization", "effective_date", "penalty", "press",
    )
    exports = fdic_scope.select(
        F.lit("FDIC").alias("regulator"), F.col("docket_number").alias("source_id"),
        F.col("respondent").alias("institution"), F.col("issued_date").alias("action_date"), "penalty",
    ).unionByName(
        occ_scope.select(
            F.lit("OCC").alias("regulator"), F.col("docket_number").alias("source_id"), "institution",
            F.col("start_date").alias("action_date"), "penalty",
        )
    )
    stated = _per_institution_month(
        distinct_orders(exports), "institution", "action_date", "penalty", "export", extra=(F.col("regulator"),)
    )
    joined = press.join(stated, ["institution_key", "month"])
    return joined.select(
        "institution_key", "month", F.col("press_institution").alias("institution"), "regulators",
        "press_orders", "press_penalty", "export_orders", "export_penalty",
        (F.col("press_penalty") == F.col("export_penalty")).alias("agrees"),
        (F.col("press_penalty") - F.col("export_penalty")).cast(AMOUNT_TYPE).alias("difference"),
    )


# -- the review queue -----------------------------------------------------------------------

def _reasons(*flags) -> F.Column:
    """Names of the flags that hold (null for the others); ``flags`` are
    ``(name, condition)``."""
    return F.array(*[F.when(cond, F.lit(name)) for name, cond in flags])


def _queue_rows(df: DataFrame, reasons: F.Column) -> DataFrame:
    return df.withColumn("reasons", F.array_sort(F.array_distinct(F.filter(reasons, lambda r: r.isNotNull()))))


def remediation_queue(
    cfpb_rows: DataFrame,
    frb_rows: DataFrame,
    register: DataFrame,
    fdic: DataFrame,
    occ: DataFrame,
    cutoff: str = CUTOFF_DATE,
) -> DataFrame:
    """``regulator, source_id, institution, penalty, reasons``: orders a person
    has to look at before the remediation counts can be trusted, largest known
    penalty first (unknown last), then by regulator and id.

    Reasons:

    - ``page_missing``, ``no_institution``, ``no_description``: the consumer
      bureau's order page is not stored, or lacks its heading or lead paragraph;
    - ``attachment_check``: a reserve-board penalty action whose press release
      states no penalty, so the order document must be read;
    - ``unparsable_date``: a listing entry, register row or export row whose
      date text is present but not a date, so its scope is unknown;
    - ``unparsable_amount``: an in-scope export row whose amount text is
      present but not a number.

    ``cfpb_rows`` are the consumer bureau's report rows with list fields and
    ``date_raw``; ``frb_rows`` the reserve board's in-scope rows with their
    penalty column; ``register``, ``fdic`` and ``occ`` the raw tables (for the
    rows whose dates fail to parse and so never reach scope).
    """
    start = F.lit(cutoff).cast("date")
    cfpb = _queue_rows(
        cfpb_rows.select(
            F.lit("CFPB").alias("regulator"), F.col("link").alias("source_id"), "institution",
            parse_amount(F.col("civil_money_penalty")).alias("penalty"),
            F.coalesce("issues", _empty()).alias("_issues"), "date_raw",
        ),
        F.concat(
            "_issues",
            _reasons(("unparsable_date", F.col("date_raw").isNotNull() & iso_date_part(F.col("date_raw")).isNull())),
        ),
    )
    frb_flagged = _queue_rows(
        frb_rows.select(
            F.lit("FRB").alias("regulator"), F.col("row_no").cast("string").alias("source_id"),
            F.col("banking_organization").alias("institution"),
            parse_amount(F.col("civil_money_penalty")).alias("penalty"),
            F.col("civil_money_penalty").alias("_cmp"), F.coalesce("issues", _empty()).alias("_issues"),
        ),
        F.concat("_issues", _reasons(("attachment_check", F.col("_cmp") == F.lit(ATTACHMENT_CHECK)))),
    )
    frb_undated = _queue_rows(
        register.where(
            F.col("banking_organization").isNotNull()
            & F.col("effective_date").isNotNull()
            & parse_mdy(F.col("effective_date")).isNull()
        ).select(
            F.lit("FRB").alias("regulator"), F.col("row_no").cast("string").alias("source_id"),
            F.col("banking_organization").alias("institution"), F.lit(None).cast(AMOUNT_TYPE).alias("penalty"),
        ),
        F.array(F.lit("unparsable_date")),
    )

    def export_rows(df, regulator, name, party, date, amount, people):
        dated = parse_mdy(F.col(date))
        to_firm = ~is_individual(F.col(party), people)
        raw_amount = strip_ws(F.col(amount))
        rows = df.where(to_firm).select(
            F.lit(regulator).alias("regulator"), F.col("docket_number").alias("source_id"),
            F.col(name).alias("institution"), parse_amount_text(F.col(amount)).alias("penalty"),
            (F.col(date).isNotNull() & (strip_ws(F.col(date)) != "") & dated.isNull()).alias("_bad_date"),
            ((dated >= start) & raw_amount.isNotNull() & (raw_amount != "") & parse_amount_text(F.col(amount)).isNull()).alias("_bad_amount"),
        )
        return _queue_rows(
            rows.distinct(),
            _reasons(("unparsable_date", F.col("_bad_date")), ("unparsable_amount", F.col("_bad_amount"))),
        )

    # Party types that mark an order to a person, as each agency's scope uses them.
    fdic_q = export_rows(fdic, "FDIC", "respondent", "respondent_type", "issued_date", "cmp_amount", ("individual",))
    occ_q = export_rows(occ, "OCC", "institution", "party_type", "start_date", "amount", INDIVIDUAL_PARTY_TYPES)
    columns = ["regulator", "source_id", "institution", "penalty", "reasons"]
    queue = (
        cfpb.select(*columns)
        .unionByName(frb_flagged.select(*columns))
        .unionByName(frb_undated.select(*columns))
        .unionByName(fdic_q.select(*columns))
        .unionByName(occ_q.select(*columns))
        .where(F.size("reasons") > 0)
    )
    return queue.orderBy(F.col("penalty").desc_nulls_last(), "regulator", "source_id")


def review_reason_counts(queue: DataFrame) -> DataFrame:
    """``regulator, reason, orders``: how many queued orders carry each reason."""
    return (
        queue.select("regulator", F.explode("reasons").alias("reason"))
        .groupBy("regulator", "reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )


def remediation_by_product(actions: DataFrame, products: DataFrame, unclassified: str = "Unclassified") -> DataFrame:
    """``regulator, product, orders, possible_remediation, total_penalty,
    total_redress``: the cross-regulator orders per product type.

    ``actions`` are the in-scope orders in common columns; ``products`` holds
    ``regulator, source_id, products`` (one row per order).  An order counts
    once under each of its products, and under ``unclassified`` when it has
    none; possible remediation is a penalty or redress above zero.
    """
    typed = products.groupBy(*ORDER_KEYS).agg(F.array_distinct(F.flatten(F.collect_list("products"))).alias("products"))
    joined = actions.join(typed, list(ORDER_KEYS), "left")
    kinds = F.when(F.size(F.coalesce("products", _empty())) > 0, F.col("products")).otherwise(F.array(F.lit(unclassified)))
    flag = (F.coalesce(F.col("penalty"), F.lit(0)) > 0) | (F.coalesce(F.col("redress"), F.lit(0)) > 0)
    return (
        joined.select("regulator", F.explode(kinds).alias("product"), "penalty", "redress", flag.alias("_flag"))
        .groupBy("regulator", "product")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.count_if("_flag").cast("bigint").alias("possible_remediation"),
            F.sum(F.when(F.col("penalty") > 0, F.col("penalty"))).cast(AMOUNT_TYPE).alias("total_penalty"),
            F.sum(F.when(F.col("redress") > 0, F.col("redress"))).cast(AMOUNT_TYPE).alias("total_redress"),
        )
    )
