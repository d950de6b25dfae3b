"""Jobs against their plain SQL statements, run by DuckDB over the same tables."""

import datetime as dt
import decimal

import duckdb
import pytest

from orderwatch import jobs
from orderwatch.operators import register as register_ops
from orderwatch.plans import agencies, monitoring
from orderwatch.sources import exports, pages, register
from orderwatch.streaming import page_refresh

TABLES = ("web_pages", "fed_register", "fdic_export", "occ_export", "occ_documents", "product_terms")

PAIRS = {
    "scan_agency_exports": (jobs.scan_agency_exports, exports.SCAN_AGENCY_EXPORTS_SQL),
    "filter_export_dates": (jobs.filter_export_dates, agencies.FILTER_EXPORT_DATES_SQL),
    "exclude_individuals": (jobs.exclude_individuals, agencies.EXCLUDE_INDIVIDUALS_SQL),
    "filter_positive_penalty": (jobs.filter_positive_penalty, agencies.FILTER_POSITIVE_PENALTY_SQL),
    "link_order_documents": (jobs.link_order_documents, agencies.LINK_ORDER_DOCUMENTS_SQL),
    "fdic_docket_conflicts": (jobs.fdic_docket_conflicts, agencies.FDIC_DOCKET_CONFLICTS_SQL),
    "fdic_scope_report": (jobs.fdic_scope_report, agencies.FDIC_SCOPE_REPORT_SQL),
    "occ_scope_report": (jobs.occ_scope_report, agencies.OCC_SCOPE_REPORT_SQL),
    "scan_register": (jobs.scan_register, register.SCAN_REGISTER_SQL),
    "drop_register_columns": (jobs.drop_register_columns, register_ops.DROP_REGISTER_COLUMNS_SQL),
    "parse_register_dates": (jobs.parse_register_dates, register_ops.PARSE_REGISTER_DATES_SQL),
    "filter_effective_since": (jobs.filter_effective_since, register_ops.FILTER_EFFECTIVE_SINCE_SQL),
    "filter_has_organization": (jobs.filter_has_organization, register_ops.FILTER_HAS_ORGANIZATION_SQL),
    "flag_penalty_action": (jobs.flag_penalty_action, register_ops.FLAG_PENALTY_ACTION_SQL),
    "register_ingest": (jobs.register_ingest, register_ops.REGISTER_INGEST_SQL),
    "fetch_failure_report": (jobs.fetch_failure_report, monitoring.FETCH_FAILURE_REPORT_SQL),
    "page_snapshot_ingest": (jobs.page_snapshot_ingest, pages.PAGE_SNAPSHOT_INGEST_SQL),
    "incremental_page_refresh": (page_refresh.incremental_page_refresh_job, page_refresh.INCREMENTAL_PAGE_REFRESH_SQL),
    "report_changes": (jobs.report_changes, monitoring.REPORT_CHANGES_SQL),
}


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=dt.timezone.utc).astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf01}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, sf01, duck, name):
    job, sql = PAIRS[name]
    got = job(spark, sf01).collect()
    want = duck.sql(sql).fetchall()
    assert want, "the SQL should select rows on these tables"
    assert canon(got) == canon(want)
