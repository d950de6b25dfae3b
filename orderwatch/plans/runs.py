"""A kept history of report runs, and the log of what each run changed.

Both report jobs are repeated on a schedule.  Every run stays under its date, so the log
can be made again at any time, and a run that is repeated replaces only itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwatch.plans.consumer_bureau import consumer_bureau_report
from orderwatch.plans.monitoring import as_of
from orderwatch.plans.reserve_board import reserve_board_report
from orderwatch.sources.reports import read_dated_report, write_dated_report

#: Per regulator the folder of its runs, what names an order, and columns that only order the rows.
REPORTS = {"CFPB": ("consumer_bureau", "link", ("ordinal",)), "FRB": ("reserve_board", "row_no", ())}


def two_monthly(year: int) -> list[dt.date]:
    """The last days of every second month of ``year``."""
    return [dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1) for month in range(2, 13, 2)]


def save_runs(fetches: DataFrame, register: DataFrame, history: str, run_dates: Sequence[dt.date]) -> None:
    """Build both reports as of the end of each date (UTC) and save them in ``history``."""
    for day in run_dates:
        pages = as_of(fetches, dt.datetime.combine(day, dt.time.max))
        known = reserve_board_report(register, pages).where(F.col("effective_date") <= F.lit(day))
        for regulator, report in (("CFPB", consumer_bureau_report(pages)), ("FRB", known)):
            write_dated_report(report, f"{history}/{REPORTS[regulator][0]}", day)


def _orders(spark: SparkSession, history: str, regulator: str, run_dates: Sequence[dt.date]) -> DataFrame:
    """``regulator, run, key, print``: each order of each run with a fingerprint of its rows."""
    folder, key, aside = REPORTS[regulator]
    runs = None
    for number, day in enumerate(run_dates):
        rows = read_dated_report(spark, f"{history}/{folder}", day).drop("run_date", *aside)
        one = rows.select(F.lit(number).alias("run"), F.col(key).cast("string").alias("key"), F.xxhash64(*rows.columns).alias("h"))
        runs = one if runs is None else runs.unionByName(one)
    prints = runs.groupBy("run", "key").agg(F.struct(F.min("h"), F.max("h")).alias("print"))
    return prints.withColumn("regulator", F.lit(regulator))


def run_log(spark: SparkSession, history: str, run_dates: Sequence[dt.date]) -> DataFrame:
    """``run_date, regulator, orders, added, removed, changed`` for every saved run.

    ``orders`` counts the distinct orders of a run.  Against the run before it, ``added``
    counts orders that are new, ``removed`` those that are gone and ``changed`` those with
    another value in any column but their place in the report.  A run without orders has a
    row too.  An order is walked through its own runs only, so no task sees a whole run.
    """
    run_dates = sorted(run_dates)
    orders = _orders(spark, history, "CFPB", run_dates).unionByName(_orders(spark, history, "FRB", run_dates))
    through = Window.partitionBy("regulator", "key").orderBy("run")
    walked = orders.select(
        "regulator", "run", (F.lag("run").over(through) == F.col("run") - 1).alias("_before"),
        (F.lead("run").over(through) == F.col("run") + 1).alias("_after"), (F.lag("print").over(through) != F.col("print")).alias("_other"),
    )
    held = F.coalesce("_before", F.lit(False))
    here = walked.select("regulator", "run", F.lit(1).alias("orders"), (~held).cast("int").alias("added"), F.lit(0).alias("removed"), (held & F.col("_other")).cast("int").alias("changed"))
    gone = walked.where(~F.coalesce("_after", F.lit(False))).select(
        "regulator", (F.col("run") + 1).alias("run"), F.lit(0).alias("orders"), F.lit(0).alias("added"), F.lit(1).alias("removed"), F.lit(0).alias("changed")
    )
    numbers = ["orders", "added", "removed", "changed"]
    counts = here.unionByName(gone).groupBy("regulator", "run").agg(*[F.sum(c).alias(c) for c in numbers])
    schedule = spark.createDataFrame([(n, d, r) for n, d in enumerate(run_dates) for r in REPORTS], "run int, run_date date, regulator string")
    return schedule.join(counts, ["regulator", "run"], "left").select(
        "run_date", "regulator", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers]
    )
