"""Plan shape: one parse per page, filters at the scan, no shuffle in attribution."""

from orderwatch import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_details_parses_each_page_once(spark, sf01):
    plan = plan_text(jobs.order_details(spark, sf01))
    assert plan.count("MapInArrow") == 1
    assert "PushedFilters: [IsNotNull(url), IsNotNull(http_status), StringStartsWith(url," in plan


def test_snapshot_reduction_combines_before_the_shuffle(spark, sf01):
    plan = plan_text(jobs.detail_description(spark, sf01))
    assert "partial_max" in plan
    # Only narrow columns are aggregated and sorted, and the filter stands before the HTML's shuffle.
    for line in plan.split("\n"):
        assert "html" not in line or not ("Aggregate" in line or "Sort " in line), line
    html = next(line for line in plan[plan.index("Exchange"):].split("\n") if "html" in line)
    assert "Project" in html and "BroadcastHashJoin [_row" in plan


def test_register_scan_reads_only_needed_columns(spark, sf01):
    df = jobs.flag_penalty_action(spark, sf01)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "ReadSchema" in line or "FileScan" in line]
    joined = " ".join(scan)
    assert "action" in joined and "banking_organization" not in joined


def test_jobs_that_reuse_parsed_pages_parse_them_once(spark, sf01):
    # These read their parsed pages twice; the pages are parsed once, in a
    # checkpoint, so the final plan holds no second parse.
    for df in (jobs.press_product_types(spark, sf01), jobs.summarize_product_types(spark, sf01),
               jobs.status_changes(spark, sf01)):
        assert plan_text(df).count("MapInArrow") <= 1


def test_cross_checks_join_on_keys_only(spark, sf01):
    for df in (jobs.penalty_vs_register_amounts(spark, sf01), jobs.repeat_offenders(spark, sf01),
               jobs.penalty_history(spark, sf01), jobs.remediation_queue(spark, sf01)):
        plan = plan_text(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_penalty_cross_check_sums_before_joining(spark, sf01):
    plan = plan_text(jobs.penalty_vs_register_amounts(spark, sf01))
    join_at = max(plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin"), plan.find("ShuffledHashJoin"))
    assert join_at >= 0
    # Both sides of the final join are aggregates per institution key and month.
    assert plan[join_at:].count("keys=[institution_key") >= 2
