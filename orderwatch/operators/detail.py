"""Fields of the consumer bureau's order (detail) pages.

Raw element texts come from one extraction pass; label gating, the Court slice
and the docket position rule are column expressions on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.config import DETAIL_LABELS
from orderwatch.operators.extract import Field, extract_fields

ITEM = ".m-related-metadata__item-container"

# Raw selections; all use glued text.
RAW_FIELDS = {
    "h4_texts": Field("h4_texts", ("h3.h4",), many=True),
    "institution": Field("institution", ("div.o-item-introduction", "h1")),
    "forum": Field("forum", (f"{ITEM} .m-list__item span",), many=True),
    "court_raw": Field("court_raw", (f"{ITEM}:nth-child(3)",), many=True),
    "docket_3": Field("docket_3", (f"{ITEM}:nth-child(3) p",), many=True),
    "docket_4": Field("docket_4", (f"{ITEM}:nth-child(4) p",), many=True),
    "filing_raw": Field("filing_raw", (f"{ITEM} time",), many=True),
    "status_raw": Field("status_raw", (".m-related-metadata__status div",), many=True),
    "products_raw": Field("products_raw", (".a-tag-topic__text",), many=True),
    "description": Field("description", ("p:nth-child(1)",)),
}

# Report fields and the raw selections each one needs.
DETAIL_FIELDS = {
    "institution": ("institution",),
    "forum": ("forum",),
    "court": ("h4_texts", "court_raw"),
    "docket_number": ("h4_texts", "docket_3", "docket_4"),
    "initial_filing_date": ("h4_texts", "filing_raw"),
    "status": ("h4_texts", "status_raw"),
    "products": ("h4_texts", "products_raw"),
    "description": ("description",),
}
ALL_FIELDS = tuple(DETAIL_FIELDS)


def _labelled(label):
    return F.coalesce(F.array_contains(F.col("h4_texts"), F.lit(label)), F.lit(False))


def detail_fields(snapshots: DataFrame, fields=ALL_FIELDS, with_labels: bool = False) -> DataFrame:
    """Detail fields of each page, from a single parse per page.

    ``fields`` chooses which report fields are computed (the institution is always
    included); list fields are arrays, null when the page lacks their label.
    """
    fields = ("institution",) + tuple(f for f in fields if f != "institution")
    raw = []
    for f in fields:
        for r in DETAIL_FIELDS[f]:
            if r not in raw:
                raw.append(r)
    if with_labels and "h4_texts" not in raw:
        raw.append("h4_texts")
    keep = [c for c in snapshots.columns if c != "html"]
    parsed = extract_fields(snapshots, [RAW_FIELDS[r] for r in raw], keep=keep)

    exprs = {
        "institution": F.col("institution"),
        "forum": F.col("forum"),
        "court": F.when(
            _labelled("Court"), F.transform("court_raw", lambda x: F.substr(x, F.lit(6)))
        ),
        "docket_number": F.when(
            _labelled("Docket number"),
            F.when(_labelled("Court"), F.col("docket_4")).otherwise(F.col("docket_3")),
        ),
        "initial_filing_date": F.when(_labelled("Initial filing date"), F.col("filing_raw")),
        "status": F.when(_labelled("Status"), F.col("status_raw")),
        "products": F.when(_labelled("Products"), F.col("products_raw")),
        "description": F.col("description"),
    }
    out = [F.col(c) for c in keep] + [exprs[f].alias(f) for f in fields]
    if with_labels:
        out.append(detail_labels_expr().alias("labels"))
    return parsed.select(*out)


def detail_labels_expr():
    """The known labels a page carries, in report order, each once."""
    known = F.array(*[F.lit(x) for x in DETAIL_LABELS])
    return F.filter(known, lambda label: F.coalesce(F.array_contains(F.col("h4_texts"), label), F.lit(False)))


def detail_labels(snapshots: DataFrame) -> DataFrame:
    parsed = extract_fields(snapshots, [RAW_FIELDS["h4_texts"]], keep=["url"])
    return parsed.select("url", detail_labels_expr().alias("labels"))
