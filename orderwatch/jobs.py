"""Runnable jobs: each takes a Spark session and a folder of Parquet tables
(``web_pages``, ``fed_register``, ``fdic_export``, ``occ_export``,
``occ_documents``, ``order_texts``, ``product_terms``, ``people_list``) and returns its result as a DataFrame.

Jobs that write (dated reports, quarantines, streaming tables) put their
output under the session's checkpoint folder unless given a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.config import CONSUMER_BUREAU, CUTOFF_DATE, TITLE_NOT_FOUND
from orderwatch.functions import money as MONEY
from orderwatch.functions.money import format_amount, parse_amount
from orderwatch.functions.names import name_variants as name_variants_expr
from orderwatch.functions.links import resolve_link
from orderwatch.operators import listing as L
from orderwatch.operators.attribution import attribute_amounts as attribute_amounts_op
from orderwatch.operators.attribution import phrase_mentions as phrase_mentions_expr
from orderwatch.operators.attribution import with_candidates
from orderwatch.operators.detail import detail_fields, detail_labels as detail_labels_op
from orderwatch.operators.extract import Field, extract_fields as extract_fields_op
from orderwatch.operators.press import with_penalty_amounts
from orderwatch.operators import register as R
from orderwatch.plans import agencies as A
from orderwatch.plans import consumer_bureau as CB
from orderwatch.plans import documents as D
from orderwatch.plans import monitoring as M
from orderwatch.plans import products as P
from orderwatch.plans import reserve_board as RB
from orderwatch.plans import review as V
from orderwatch.plans import runs
from orderwatch.plans import union as U
from orderwatch.session import materialize, work_dir
from orderwatch.sources import exports as X
from orderwatch.sources.pages import latest_snapshots, read_table, failed_fetches
from orderwatch.sources.register import REGISTER_COLUMNS, null_na_tokens, validate_columns
from orderwatch.sources.reports import read_dated_report, write_dated_report


def _fetches(spark, base):
    return read_table(spark, base, "web_pages")


def _register(spark, base):
    return null_na_tokens(validate_columns(read_table(spark, base, "fed_register")))


# -- detail pages ------------------------------------------------------------

def _details(spark, base, fields=CB.ALL_FIELDS):
    return detail_fields(CB.detail_snapshots(_fetches(spark, base)), fields)


def detail_labels(spark: SparkSession, base: str) -> DataFrame:
    return detail_labels_op(CB.detail_snapshots(_fetches(spark, base)))


def detail_institution(spark, base):
    return _details(spark, base, ("institution",)).select("url", "institution")


def detail_forum(spark, base):
    return _details(spark, base, ("forum",)).select("url", "forum")


def detail_court(spark, base):
    return _details(spark, base, ("court",)).select("url", "court")


def detail_docket(spark, base):
    return _details(spark, base, ("docket_number",)).select("url", "docket_number")


def detail_filing_date(spark, base):
    return _details(spark, base, ("initial_filing_date",)).select("url", "initial_filing_date")


def detail_status(spark, base):
    return _details(spark, base, ("status",)).select("url", "status")


def detail_products(spark, base):
    return _details(spark, base, ("products",)).select("url", "products")


def detail_description(spark, base):
    return _details(spark, base, ("description",)).select("url", "description")


def order_details(spark, base):
    return CB.order_details(_fetches(spark, base))


def extract_fields(spark, base, selectors=None):
    """Text of every element matching each selector, per stored page (latest
    snapshot), as array columns named ``f0, f1, ...`` or by the given keys."""
    selectors = selectors or {
        "headings": "h1",
        "labels": "h3.h4",
        "titles": ".title",
        "entry_links": "h3.o-post-preview__title a",
    }
    specs = [Field(name, (sel,), "glued", many=True) for name, sel in selectors.items()]
    snaps = latest_snapshots(_fetches(spark, base))
    return extract_fields_op(snaps, specs, keep=["url", "page_key"])


# -- amounts in order descriptions --------------------------------------------

def _descriptions(spark, base):
    return _details(spark, base, ("institution", "description")).select("url", "institution", "description")


def money_mentions(spark, base):
    d = _descriptions(spark, base)
    return d.select("url", F.posexplode(MONEY.money_mentions(F.col("description"))).alias("p", "m")).select(
        "url", (F.col("p") + 1).cast("int").alias("idx"), "m.mention", "m.start", "m.end"
    )


def phrase_mentions(spark, base):
    d = _descriptions(spark, base)
    return d.select("url", F.explode(phrase_mentions_expr(F.col("description"))).alias("p")).select(
        "url", "p.rank", "p.start", "p.phrase", "p.end"
    )


def name_variants(spark, base):
    names = _details(spark, base, ("institution",)).select("institution").where(
        F.col("institution").isNotNull()
    ).distinct()
    return names.select("institution", name_variants_expr(F.col("institution")).alias("variants"))


def _candidates(spark, base):
    c = with_candidates(_descriptions(spark, base))
    return c.select("url", F.explode("candidates").alias("c")).select("url", "c.*")


def nearest_phrase(spark, base):
    return _candidates(spark, base).select("url", "idx", "phrase", "rank", "distance")


def attribution_candidates(spark, base):
    return _candidates(spark, base).select("url", "idx", "context", "phrase_ok", "name_ok", "category")


def attribute_amounts(spark, base):
    return attribute_amounts_op(_descriptions(spark, base)).select("url", "penalty", "redress")


def parse_amounts(spark, base):
    return money_mentions(spark, base).select("url", "idx", parse_amount(F.col("mention")).alias("amount"))


def format_amounts(spark, base):
    return parse_amounts(spark, base).select("url", "idx", format_amount(F.col("amount")).alias("display"))


def institution_penalty_totals(spark, base):
    return P.institution_penalty_totals(order_details(spark, base))


# -- listing -------------------------------------------------------------------

def _parsed_listing(spark, base):
    return materialize(L.parse_listing_pages(_fetches(spark, base)))


def listing_page_count(spark, base):
    return L.listing_page_count(L.parse_listing_pages(_fetches(spark, base)))


def listing_entries(spark, base):
    return L.listing_entries(L.parse_listing_pages(_fetches(spark, base)))


def listing_page_urls(spark, base):
    return L.listing_page_urls(L.parse_listing_pages(_fetches(spark, base))).select("page_no", "url")


def take_until_empty_page(spark, base):
    scoped = L.scoped_listing(_parsed_listing(spark, base))
    return L.take_until_empty_page(scoped).select("page_no", "url", F.col("n_entries").alias("entries"))


def take_until_cutoff(spark, base):
    scoped = L.scoped_listing(_parsed_listing(spark, base))
    return L.take_until_cutoff(scoped).select("page_no", "pos", "date_raw", "href")


def resolve_links(spark, base):
    entries = listing_entries(spark, base).where(F.col("href").isNotNull())
    return entries.select("url", "pos", "href", resolve_link(F.col("href"), CONSUMER_BUREAU.root).alias("link"))


def order_links(spark, base):
    return L.order_links(_fetches(spark, base)).select("ordinal", "link")


def attach_page(spark, base):
    fetches = _fetches(spark, base)
    links = materialize(L.order_links(fetches).select("ordinal", "link"))
    wanted = links.select(F.col("link").alias("url")).distinct()
    snaps = latest_snapshots(fetches.join(wanted, "url", "left_semi")).select(
        F.col("url").alias("link"), "page_key", "fetched_at"
    )
    return links.join(snaps, "link", "left").select("ordinal", "link", "page_key", "fetched_at")


# -- reports ---------------------------------------------------------------------

def consumer_bureau_rows(spark, base):
    return CB.consumer_bureau_rows(_fetches(spark, base))


def consumer_bureau_report_from(spark, fetches, out_base=None, run_date="2024-12-31") -> DataFrame:
    """Build the report from ``fetches``, write it as a dated run and return that
    run's rows in listing order."""
    out_base = out_base or work_dir(spark, "consumer_bureau_report")
    report = CB.consumer_bureau_report(fetches)
    write_dated_report(report, out_base, run_date)
    return read_dated_report(spark, out_base, run_date).drop("run_date").select(*CB.REPORT_COLUMNS).orderBy("ordinal")


def consumer_bureau_report(spark, base):
    return consumer_bureau_report_from(spark, _fetches(spark, base))


def write_dated_report_job(spark, base, run_date="2024-12-31", out_base=None):
    """Write the consumer bureau report under its run date and return that run's
    rows as read back."""
    out_base = out_base or work_dir(spark, "dated_reports")
    report = CB.consumer_bureau_report(_fetches(spark, base)).drop("issues")
    write_dated_report(report, out_base, run_date)
    return read_dated_report(spark, out_base, run_date).orderBy("ordinal")


def select_fields(spark, base, fields=("initial_filing_date", "products", "civil_money_penalty")):
    """The consumer bureau report with only the chosen fields."""
    return CB.select_fields(_fetches(spark, base), fields)


def report_csv_run(spark, base, run_date="2024-12-31", out_base=None):
    """Write the reserve board report as CSV under its run date and return that
    run's rows as read back."""
    out_base = out_base or work_dir(spark, "csv_reports")
    report = CB.flatten_lists(RB.reserve_board_report(_register(spark, base), _fetches(spark, base)), ("issues",))
    write_dated_report(report, out_base, run_date, "csv")
    return read_dated_report(spark, out_base, run_date, "csv", report.schema)


def reserve_board_report_from(spark, register, fetches, out_base=None, run_date="2024-12-31") -> DataFrame:
    out_base = out_base or work_dir(spark, "reserve_board_report")
    report = RB.reserve_board_report(register, fetches)
    write_dated_report(report, out_base, run_date)
    return read_dated_report(spark, out_base, run_date).drop("run_date").select(*RB.REPORT_COLUMNS).orderBy("row_no")


def reserve_board_report(spark, base):
    return reserve_board_report_from(spark, _register(spark, base), _fetches(spark, base))


def collection_run_log(spark, base, run_dates=None, history=None):
    """Repeat both report jobs every second month, keep every run, and log what each changed."""
    run_dates = run_dates or runs.two_monthly(2024)
    history = history or work_dir(spark, "report_history")
    runs.save_runs(_fetches(spark, base), _register(spark, base), history, run_dates)
    return runs.run_log(spark, history, run_dates)


# -- register ----------------------------------------------------------------------

def scan_register(spark, base):
    return _register(spark, base)


def drop_register_columns(spark, base):
    return R.drop_register_columns(_register(spark, base))


def parse_register_dates(spark, base):
    return R.parse_register_dates(_register(spark, base)).select("row_no", "effective_date")


def filter_effective_since(spark, base, cutoff=CUTOFF_DATE):
    return R.filter_effective_since(R.parse_register_dates(_register(spark, base)), cutoff).select(
        "row_no", "effective_date"
    )


def filter_has_organization(spark, base):
    return R.filter_has_organization(_register(spark, base)).select("row_no", "banking_organization")


def complete_register_urls(spark, base):
    return R.complete_register_urls(_register(spark, base)).select("row_no", "url")


def flag_penalty_action(spark, base):
    return R.flag_penalty_action(_register(spark, base)).select("row_no", "is_penalty")


def register_ingest(spark, base, quarantine_path=None):
    """Typed register rows; rows with an unusable effective date go to a
    quarantine table written beside the job's output."""
    rows, quarantine = R.register_ingest(validate_columns(read_table(spark, base, "fed_register"), REGISTER_COLUMNS))
    quarantine.write.mode("errorifexists").parquet(quarantine_path or work_dir(spark, "register_quarantine"))
    return rows.select(
        "row_no", "effective_date", "banking_organization", "individual", "individual_affiliation",
        "name", "action", "url", "note", "termination_date",
    )


# -- press releases ------------------------------------------------------------------

def _press(spark, base):
    return RB.press_texts(RB.press_snapshots(_fetches(spark, base)))


def press_title(spark, base):
    return _press(spark, base).select("url", F.coalesce("press_title", F.lit(TITLE_NOT_FOUND)).alias("press_title"))


def press_paragraphs(spark, base):
    return _press(spark, base).select("url", "paragraphs")


def drop_boilerplate(spark, base):
    return _press(spark, base).select("url", F.col("kept").alias("paragraphs"), "description")


def first_penalty_amount(spark, base):
    texts = _press(spark, base).select(
        "url", F.coalesce("press_title", F.lit(TITLE_NOT_FOUND)).alias("press_title"), "description"
    )
    return with_penalty_amounts(texts).select("url", "title_amount", "body_amount")


def press_money_mentions(spark, base):
    texts = _press(spark, base).select(
        "url",
        F.array(
            F.struct(F.lit("title").alias("part"), F.coalesce("press_title", F.lit(TITLE_NOT_FOUND)).alias("text")),
            F.struct(F.lit("body").alias("part"), F.col("description").alias("text")),
        ).alias("parts"),
    ).select("url", F.explode("parts").alias("t")).select("url", "t.part", "t.text")
    return texts.select("url", "part", F.posexplode(MONEY.money_mentions(F.col("text"))).alias("p", "m")).select(
        "url", "part", (F.col("p") + 1).cast("int").alias("idx"), "m.mention", "m.start", "m.end"
    )


def penalty_with_fallback(spark, base):
    rows = RB.register_press_rows(_register(spark, base), _fetches(spark, base))
    return rows.select("row_no", "civil_money_penalty")


# -- agency exports --------------------------------------------------------------------

def _exports(spark, base):
    return X.scan_agency_exports(read_table(spark, base, "fdic_export"), read_table(spark, base, "occ_export"))


def scan_agency_exports(spark, base):
    return _exports(spark, base)


def filter_export_dates(spark, base):
    return A.filter_export_dates(_exports(spark, base)).select("regulator", "docket_number", "action_date")


def exclude_individuals(spark, base):
    return A.exclude_individuals(_exports(spark, base)).select("regulator", "docket_number", "institution", "party_type")


def filter_positive_penalty(spark, base):
    return A.filter_positive_penalty(A.with_penalty(_exports(spark, base))).select("regulator", "docket_number", "penalty")


def link_order_documents(spark, base):
    occ = read_table(spark, base, "occ_export").select("docket_number")
    return A.link_order_documents(occ, read_table(spark, base, "occ_documents")).select(
        "docket_number", "document_url", "document_type"
    )


def fdic_docket_conflicts(spark, base):
    return A.fdic_docket_conflicts(read_table(spark, base, "fdic_export"))


def fdic_scope_report(spark, base):
    return A.fdic_scope_report(read_table(spark, base, "fdic_export"))


def occ_scope_report(spark, base):
    return A.occ_scope_report(read_table(spark, base, "occ_export"), read_table(spark, base, "occ_documents"))


# -- across regulators -------------------------------------------------------------------

def _actions(spark, base):
    fetches = _fetches(spark, base)
    register = _register(spark, base)
    return U.actions_union(
        CB.consumer_bureau_rows(fetches),
        RB.reserve_board_report(register, fetches),
        A.fdic_in_scope(read_table(spark, base, "fdic_export")),
        A.occ_in_scope(read_table(spark, base, "occ_export"), read_table(spark, base, "occ_documents")),
    )


def actions_union(spark, base):
    return _actions(spark, base)


def institution_orders(spark, base):
    """All regulators' in-scope orders but those to people on the reviewer's list."""
    return U.exclude_people(_actions(spark, base), read_table(spark, base, "people_list"))


def regulator_summary(spark, base):
    return U.regulator_summary(_actions(spark, base))


def monthly_action_counts(spark, base):
    return U.monthly_action_counts(_actions(spark, base))


def top_penalized_institutions(spark, base):
    return U.top_penalized_institutions(_actions(spark, base))


def institution_alias_groups(spark, base):
    return U.institution_alias_groups(_actions(spark, base))


def repeat_offenders(spark, base):
    """Firms with more than one in-scope order across the four regulators; the
    cross-regulator table is computed once and feeds both the alias groups and
    the counts."""
    actions = materialize(_actions(spark, base))
    return U.repeat_offenders(actions, U.institution_alias_groups(actions))


def penalty_history(spark, base):
    """Each firm's dated orders across regulators with running totals by day."""
    actions = materialize(_actions(spark, base))
    return U.penalty_history(actions, U.institution_alias_groups(actions))


def institution_registry_matches(spark, base):
    """Orders of firms that no other regulator's export names."""
    actions = materialize(_actions(spark, base))
    return U.institution_registry_matches(actions, U.institution_alias_groups(actions))


def distinct_institutions_approx(spark, base):
    return U.distinct_institutions_approx(_actions(spark, base))


def penalty_quantiles_approx(spark, base):
    return U.penalty_quantiles_approx(_actions(spark, base))


# -- review across regulators --------------------------------------------------------------

def _frb_rows(spark, base):
    return RB.register_press_rows(_register(spark, base), _fetches(spark, base))


def press_product_types(spark, base):
    return V.press_product_types(
        _frb_rows(spark, base),
        A.fdic_in_scope(read_table(spark, base, "fdic_export")),
        A.occ_in_scope(read_table(spark, base, "occ_export"), read_table(spark, base, "occ_documents")),
        read_table(spark, base, "product_terms"),
    )


def penalty_vs_register_amounts(spark, base):
    return V.penalty_vs_register_amounts(
        _frb_rows(spark, base),
        A.fdic_in_scope(read_table(spark, base, "fdic_export")),
        A.occ_in_scope(read_table(spark, base, "occ_export"), read_table(spark, base, "occ_documents")),
    )


def remediation_queue(spark, base):
    fetches = _fetches(spark, base)
    register = _register(spark, base)
    return V.remediation_queue(
        CB.consumer_bureau_rows(fetches),
        RB.register_press_rows(register, fetches),
        register,
        read_table(spark, base, "fdic_export"),
        read_table(spark, base, "occ_export"),
    )


def remediation_by_product(spark, base):
    """Orders and possible remediation per regulator and product type.  Each
    regulator's rows are computed once (checkpointed) and feed both the order
    table and the product types."""
    fetches = _fetches(spark, base)
    cfpb = materialize(CB.consumer_bureau_rows(fetches))
    frb = materialize(RB.register_press_rows(_register(spark, base), fetches))
    fdic = A.fdic_in_scope(read_table(spark, base, "fdic_export"))
    occ = A.occ_in_scope(read_table(spark, base, "occ_export"), read_table(spark, base, "occ_documents"))
    terms = read_table(spark, base, "product_terms")
    actions = U.actions_union(cfpb, frb, fdic, occ)
    cfpb_types = P.summarize_product_types(cfpb.select(F.col("link").alias("url"), "description"), terms).select(
        F.lit("CFPB").alias("regulator"), F.col("url").alias("source_id"), "products"
    )
    other_types = V.press_product_types(frb, fdic, occ, terms).select("regulator", "source_id", "products")
    return V.remediation_by_product(actions, cfpb_types.unionByName(other_types))


def review_reason_counts(spark, base):
    return V.review_reason_counts(remediation_queue(spark, base))


# -- order documents -----------------------------------------------------------------------

def _order_documents(spark, base):
    return D.order_documents(
        R.in_scope_register(_register(spark, base)),
        A.fdic_in_scope(read_table(spark, base, "fdic_export")),
        A.occ_in_scope(read_table(spark, base, "occ_export"), read_table(spark, base, "occ_documents")),
        read_table(spark, base, "order_texts"),
    )


def order_text_product_types(spark, base):
    return D.order_text_product_types(
        _order_documents(spark, base), read_table(spark, base, "order_texts"), read_table(spark, base, "product_terms")
    )


def order_text_amounts(spark, base):
    return D.order_text_amounts(_order_documents(spark, base), read_table(spark, base, "order_texts"))


def attachment_penalties(spark, base):
    report = RB.reserve_board_report(_register(spark, base), _fetches(spark, base))
    return D.attachment_penalties(report, read_table(spark, base, "order_texts"))


# -- products ------------------------------------------------------------------------------

def summarize_product_types(spark, base):
    return P.summarize_product_types(_descriptions(spark, base), read_table(spark, base, "product_terms"))


def product_mix_by_year(spark, base):
    return P.product_mix_by_year(_details(spark, base, ("initial_filing_date", "products")))


def product_type_classifier(spark, base):
    return P.product_type_classifier(_details(spark, base, ("description", "products")))


# -- monitoring -------------------------------------------------------------------------------

def page_snapshot_ingest(spark, base, quarantine_path=None):
    """Latest successful snapshot per URL with its fetch count; failed fetches
    are written to a quarantine table."""
    fetches = _fetches(spark, base)
    failed_fetches(fetches).drop("html").write.mode("errorifexists").parquet(
        quarantine_path or work_dir(spark, "fetch_quarantine")
    )
    return latest_snapshots(fetches, count_fetches=True)


def status_changes(spark, base):
    return M.status_changes(_fetches(spark, base))


def fetch_failure_report(spark, base):
    return M.fetch_failure_report(_fetches(spark, base))


def layout_change_monitor(spark, base):
    return M.layout_change_monitor(_fetches(spark, base))


def layout_change_alerts(spark, base):
    return M.layout_change_alerts(M.layout_change_monitor(_fetches(spark, base)))


def report_run_changes(spark, base, t1="2024-06-30", t2="2024-12-31", out_base=None):
    """Build the consumer bureau report from the pages as fetched by ``t1`` and
    by ``t2``, write each as the run of that date, and list the links whose
    report rows were added, removed or changed between the two runs."""
    fetches = _fetches(spark, base)
    out_base = out_base or work_dir(spark, "report_runs")
    for t in (t1, t2):
        write_dated_report(CB.consumer_bureau_report(M.as_of(fetches, t)), out_base, t)
    old, new = (read_dated_report(spark, out_base, t).drop("run_date") for t in (t1, t2))
    columns = [c for c in CB.REPORT_COLUMNS if c not in ("ordinal", "link")]
    return M.run_changes(old, new, "link", columns)


def report_changes(spark, base, t1="2024-01-01", t2="2024-12-31"):
    return M.report_changes(_fetches(spark, base), t1, t2)
