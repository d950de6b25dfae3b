"""All four regulators' in-scope orders in one table, and what is computed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.dates import iso_date_part
from orderwatch.functions.money import AMOUNT_TYPE, parse_amount
from orderwatch.functions.names import name_forms
from orderwatch.functions.text import WS, strip_ws
from orderwatch.session import materialize

ACTION_COLUMNS = ("regulator", "source_id", "institution", "action_date", "penalty", "redress")
REGULATORS = ("CFPB", "FRB", "FDIC", "OCC")


def _number(display):
    """A report's amount text read back as a number; sentinels and null give null."""
    return parse_amount(display)


def actions_union(cfpb_rows: DataFrame, frb_report: DataFrame, fdic_scope: DataFrame, occ_scope: DataFrame) -> DataFrame:
    """One row per in-scope order of every regulator, in common columns.

    ``cfpb_rows`` are the consumer bureau's report rows with ``date_raw``; the
    agency tables are their scope reports before the positive-penalty filter.
    """
    cfpb = cfpb_rows.select(
        F.lit("CFPB").alias("regulator"), F.col("link").alias("source_id"), "institution",
        iso_date_part(F.col("date_raw")).alias("action_date"),
        _number(F.col("civil_money_penalty")).alias("penalty"),
        _number(F.col("redress_amount")).alias("redress"),
    )
    frb = frb_report.select(
        F.lit("FRB").alias("regulator"), F.col("row_no").cast("string").alias("source_id"),
        F.col("banking_organization").alias("institution"), F.col("effective_date").alias("action_date"),
        _number(F.col("civil_money_penalty")).alias("penalty"), F.lit(None).cast(AMOUNT_TYPE).alias("redress"),
    )
    fdic = fdic_scope.select(
        F.lit("FDIC").alias("regulator"), F.col("docket_number").alias("source_id"),
        F.col("respondent").alias("institution"), F.col("issued_date").alias("action_date"),
        "penalty", F.lit(None).cast(AMOUNT_TYPE).alias("redress"),
    )
    occ = occ_scope.select(
        F.lit("OCC").alias("regulator"), F.col("docket_number").alias("source_id"), "institution",
        F.col("start_date").alias("action_date"), "penalty", F.lit(None).cast(AMOUNT_TYPE).alias("redress"),
    )
    return cfpb.unionByName(frb).unionByName(fdic).unionByName(occ).select(
        *[F.col(c).cast(AMOUNT_TYPE).alias(c) if c in ("penalty", "redress") else F.col(c) for c in ACTION_COLUMNS]
    )


def plain_name(name):
    """A name to compare with others: no edge white space, one space for each run of it, any case."""
    return F.lower(F.regexp_replace(strip_ws(name), rf"(?U){WS}+", " "))


def exclude_people(orders: DataFrame, people: DataFrame, institution: str = "institution", name: str = "name") -> DataFrame:
    """The rows of ``orders`` whose institution isn't a listed person.

    Whole names are compared, whatever their case and white space; a listed name that is only
    part of an institution's name removes nothing.  Null and blank names match nothing, so
    orders without an institution stay.  Repeated names and orders change nothing.
    """
    listed = people.select(plain_name(F.col(name)).alias("_person")).where(F.col("_person") != "").distinct()
    return orders.join(listed, plain_name(F.col(institution)) == F.col("_person"), "left_anti")


def regulator_summary(actions: DataFrame) -> DataFrame:
    """Per regulator: orders, and orders with a penalty or redress above zero.

    Every regulator gets a row, with zeros when it has no orders.
    """
    flag = (F.coalesce(F.col("penalty"), F.lit(0)) > 0) | (F.coalesce(F.col("redress"), F.lit(0)) > 0)
    counts = actions.groupBy("regulator").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(flag).alias("possible_remediation")
    )
    spark = actions.sparkSession
    names = spark.createDataFrame([(r,) for r in REGULATORS], "regulator string")
    return names.join(F.broadcast(counts), "regulator", "left").select(
        "regulator",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("possible_remediation", F.lit(0)).cast("bigint").alias("possible_remediation"),
    )


def monthly_action_counts(actions: DataFrame) -> DataFrame:
    dated = actions.where(F.col("action_date").isNotNull())
    return dated.groupBy("regulator", F.trunc("action_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(F.col("penalty") > 0).cast("bigint").alias("with_penalty"),
    )


def top_penalized_institutions(actions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` institutions with the greatest total positive penalty.

    Totals are partial sums per map task first; the top ``k`` is taken per
    partition and merged, so nothing is globally sorted.
    """
    totals = (
        actions.where(F.col("penalty") > 0)
        .withColumn("institution", strip_ws(F.col("institution")))
        .groupBy("institution")
        .agg(F.sum("penalty").cast(AMOUNT_TYPE).alias("total_penalty"), F.count(F.lit(1)).alias("orders"))
    )
    top = totals.orderBy(F.col("total_penalty").desc(), F.col("institution").asc()).limit(k)
    rank = Window.orderBy(F.col("total_penalty").desc(), F.col("institution").asc())
    return top.select(
        F.row_number().over(rank).cast("int").alias("rank"), "institution", "total_penalty",
        F.col("orders").cast("bigint").alias("orders"),
    )


def distinct_institutions_approx(actions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct institution names per regulator
    (``rsd`` is the standard error; 0.02 keeps 95% of estimates within 4%)."""
    names = F.lower(strip_ws(F.col("institution")))
    return actions.groupBy("regulator").agg(F.approx_count_distinct(names, rsd).cast("bigint").alias("institutions"))


def penalty_quantiles_approx(actions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of positive penalties per regulator
    (rank error at most ``1/accuracy`` of the count)."""
    q = F.percentile_approx(F.col("penalty"), [0.5, 0.9], accuracy)
    return (
        actions.where(F.col("penalty") > 0)
        .groupBy("regulator")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
        .select("regulator", "n", F.col("q")[0].cast(AMOUNT_TYPE).alias("p50"), F.col("q")[1].cast(AMOUNT_TYPE).alias("p90"))
    )


def institution_alias_groups(actions: DataFrame) -> DataFrame:
    """Connected components of institution names linked by a shared cleaned form.

    Names and forms form a bipartite graph; every name starts with its own label
    and each round takes the least label over the forms it shares, then the
    label of that label (pointer jumping), until no label changes.  Labels only
    decrease and jumping shortens chains, so long chains take about
    logarithmically many rounds.  Each round is two aggregations with map-side
    combining, so a form shared by a huge number of names costs one row per map
    task; state is checkpointed every round to keep the lineage short.
    """
    # The distinct names are computed once; the upstream plan (page parsing and
    # the four regulators' scopes) is not run again for the edges or labels.
    names = materialize(
        actions.select(strip_ws(F.col("institution")).alias("name"))
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
    )
    edges = materialize(names.select("name", F.explode(name_forms(F.col("name"))).alias("form")))
    labels = names.select("name", F.col("name").alias("label"))
    first = True
    while True:
        form_label = edges.join(labels, "name").groupBy("form").agg(F.min("label").alias("label"))
        proposed = edges.join(form_label, "form").groupBy("name").agg(F.min("label").alias("proposal"))
        updated = labels.join(proposed, "name", "left").select(
            "name", F.least("label", F.coalesce("proposal", "label")).alias("label"), F.col("label").alias("_old")
        )
        # Pointer jumping: a label is itself a name of the same group, so taking
        # the label's own label is safe and halves long chains every round.  In
        # the first round every label is still its own name, so there is no hop.
        if not first:
            hops = labels.select(F.col("name").alias("_via"), F.col("label").alias("_hop"))
            updated = updated.join(hops, F.col("label") == F.col("_via"), "left").select(
                "name", F.least("label", F.coalesce("_hop", "label")).alias("label"), "_old"
            )
        first = False
        updated = materialize(updated)
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.select("name", "label")
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return labels.join(sizes, "label").select("name", F.col("label").alias("group_name"), "group_size")


def distinct_orders(actions: DataFrame) -> DataFrame:
    """One row per order: of rows with the same regulator and source id (repeated links,
    amended dockets) the one with the greatest penalty, then the latest, stays."""
    named = actions.where(F.col("source_id").isNotNull())
    rest = [c for c in actions.columns if c not in ("regulator", "source_id")]
    first = ["penalty", "action_date", *[c for c in rest if c not in ("penalty", "action_date")]]
    one = named.groupBy("regulator", "source_id").agg(F.max(F.struct(*first)).alias("_one"))
    orders = one.select("regulator", "source_id", *[F.col(f"_one.{c}").alias(c) for c in rest])
    return orders.unionByName(actions.where(F.col("source_id").isNull()))


def repeat_offenders(actions: DataFrame, groups: DataFrame) -> DataFrame:
    """``group_name, orders, regulators, names, total_penalty, first_action,
    last_action``: firms (alias groups) with more than one in-scope order.

    ``groups`` maps each stripped institution name to its alias group
    (:func:`institution_alias_groups`).  Orders are counted per group with
    partial aggregation, so a firm with a large share of all orders costs one
    row per map task; ``regulators`` has at most one entry per regulator.
    """
    named = distinct_orders(actions).withColumn("name", strip_ws(F.col("institution"))).join(groups.select("name", "group_name"), "name")
    return (
        named.groupBy("group_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.array_sort(F.collect_set("regulator")).alias("regulators"),
            F.count_distinct("name").cast("bigint").alias("names"),
            F.sum(F.when(F.col("penalty") > 0, F.col("penalty"))).cast(AMOUNT_TYPE).alias("total_penalty"),
            F.min("action_date").alias("first_action"),
            F.max("action_date").alias("last_action"),
        )
        .where(F.col("orders") > 1)
    )


def institution_registry_matches(actions: DataFrame, groups: DataFrame) -> DataFrame:
    """``regulator, source_id, institution, group_name, action_date, penalty``: orders whose
    firm (alias group) has no order in the export of another regulator.

    The exports are the deposit insurer's and the currency office's.  Repeated orders are
    kept; an order without an institution name has nothing to match and is left out.
    """
    named = actions.withColumn("name", strip_ws(F.col("institution"))).join(groups.select("name", "group_name"), "name")
    exports = named.where(F.col("regulator").isin("FDIC", "OCC")).groupBy("group_name").agg(
        F.min("regulator").alias("_first"), F.max("regulator").alias("_last")
    )
    elsewhere = (F.col("_first") != F.col("regulator")) | (F.col("_last") != F.col("regulator"))
    return named.join(exports, "group_name", "left").where(~F.coalesce(elsewhere, F.lit(False))).select(
        "regulator", "source_id", "institution", "group_name", "action_date", "penalty"
    )


def penalty_history(actions: DataFrame, groups: DataFrame) -> DataFrame:
    """``group_name, regulator, source_id, institution, action_date, penalty,
    orders_to_date, penalty_to_date``: every dated in-scope order of a firm
    (alias group) with the firm's order count and positive-penalty total
    through that day, across all regulators.

    Totals are kept per day, not per order: orders of one day share the day's
    totals.  Orders are first summed per firm and day (partial aggregation),
    the running window then spans a firm's days rather than its orders, and the
    totals join back on firm and day, so a firm with a large share of all
    orders is never walked by one task.
    """
    named = (
        distinct_orders(actions).where(F.col("action_date").isNotNull())
        .withColumn("name", strip_ws(F.col("institution")))
        .join(groups.select("name", "group_name"), "name")
    )
    daily = named.groupBy("group_name", "action_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum(F.when(F.col("penalty") > 0, F.col("penalty"))), F.lit(0)).alias("_p"),
    )
    upto = Window.partitionBy("group_name").orderBy("action_date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(
        "group_name", "action_date",
        F.sum("_n").over(upto).cast("bigint").alias("orders_to_date"),
        F.sum("_p").over(upto).cast(AMOUNT_TYPE).alias("penalty_to_date"),
    )
    return named.join(running, ["group_name", "action_date"]).select(
        "group_name", "regulator", "source_id", "institution", "action_date", "penalty",
        "orders_to_date", "penalty_to_date",
    )
