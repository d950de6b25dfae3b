"""The kept history of report runs and its log; orders to listed people."""

import datetime as dt

from pyspark.sql import functions as F

from orderwatch import jobs
from orderwatch.plans import runs
from orderwatch.plans.union import exclude_people


def test_schedule_is_the_last_day_of_every_second_month():
    assert [d.isoformat() for d in runs.two_monthly(2024)] == ["2024-02-29", "2024-04-30", "2024-06-30", "2024-08-31", "2024-10-31", "2024-12-31"]


def test_runs_see_only_what_was_known_by_their_day(spark, sf001):
    days = runs.two_monthly(2024)[::5]
    log = jobs.collection_run_log(spark, sf001, days).orderBy("regulator", "run_date").collect()
    assert len(log) == 4 and all(r.orders for r in log)
    for before, after in ((log[0], log[1]), (log[2], log[3])):
        assert before.added == before.orders and after.orders == before.orders + after.added - after.removed
    effective = jobs.filter_effective_since(spark, sf001).join(jobs.filter_has_organization(spark, sf001), "row_no")
    assert [r.orders for r in log[2:]] == [effective.where(F.col("effective_date") <= F.lit(d)).count() for d in days]


def test_listed_people_are_left_out(spark):
    """Made-up names."""
    names = ["Ann  Lee", "ANN LEE ", "Ann Lee Bank", "José Ruiz", "Jose Ruiz", None, " ", "Ann Lee"]
    orders = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, institution string")
    people = spark.createDataFrame([(n,) for n in ("ann lee", " Ann Lee", None, "", " ", "JOSÉ RUIZ", "Lee")], "name string")
    assert {r.id for r in exclude_people(orders, people).collect()} == {2, 4, 5, 6}
    assert exclude_people(orders, people.limit(0)).count() == len(names)
