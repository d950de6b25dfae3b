"""Site profiles and the fixed values the extraction rules depend on.

Every value here is a default of some function argument; callers may pass others.
"""

from __future__ import annotations

from dataclasses import dataclass

# Cutoff of the collection: orders from this day on are in scope.
CUTOFF_DATE = "2022-01-01"
# Listing cutoff, compared as text with each entry's datetime attribute.
LISTING_CUTOFF = "2022-01-01T00:00:00"

# Money pattern: a dollar sign, one to three digits, comma groups, up to five
# decimals and an optional scale word.  Case-sensitive, no right boundary.
MONEY_PATTERN = r"\$\d{1,3}(?:,\d{3})*(?:\.\d{1,5})?(?:\s*(billion|million|thousand))?"

# Remedy phrases in rank order; each is searched alone, in any case.
REMEDY_PHRASES = ("redress", "refund", "penalty", "civil money penalty", "penalties")
# A nearest phrase containing one of these words makes a penalty ...
PENALTY_WORDS = ("penalty", "civil", "penalties")
# ... otherwise one of these makes redress.
REDRESS_WORDS = ("redress", "refund")
# Characters of context either side of an amount for the attribution tests.
ATTRIBUTION_WIDTH = 300

# Whole words that make a press-release amount a penalty.
PENALTY_KEYWORDS = ("penalty", "penalties", "fine", "fined", "fines", "fining")
# Characters of context either side of an amount in a press-release body.
PRESS_BODY_WIDTH = 100

# Name tokens dropped when an institution name is cleaned.
NAME_SUFFIXES = ("Inc.", "LLC", "N.A.", "et", "al.", "Corp.", "Co.", "Ltd.")

# Missing-value tokens of a CSV register (the usual spreadsheet export tokens).
NA_TOKENS = (
    "", "N/A", "NA", "NULL", "null", "n/a", "None", "nan", "NaN", "-nan", "-NaN",
    "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Detail-page labels, in report order.
DETAIL_LABELS = ("Forum", "Court", "Docket number", "Initial filing date", "Status", "Products")

# Upper-case month abbreviations of the filing-date display text.
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Party types that mark an order to a person rather than an institution.
INDIVIDUAL_PARTY_TYPES = ("individual", "institution-affiliated party")

ATTACHMENT_CHECK = "Attachment check needed"
TITLE_NOT_FOUND = "Title not found"
DESCRIPTION_NOT_FOUND = "Description not found"


@dataclass(frozen=True)
class ConsumerBureauSite:
    """Where the consumer bureau's listing and order pages live."""

    root: str = "https://www.consumer-bureau.example"
    listing_path: str = "/enforcement/actions/"

    @property
    def listing_url(self) -> str:
        return self.root + self.listing_path


@dataclass(frozen=True)
class ReserveBoardSite:
    """Where the reserve board's press releases live, and their stock sentences."""

    root: str = "https://www.reserve-board.example"
    press_path: str = "/newsevents/pressreleases/"
    stock_sentences: tuple = (
        "Further enforcement actions are listed in the public register here.",
        "Press contact: press-office@reserve-board.example or 555-0100.",
    )

    @property
    def press_prefix(self) -> str:
        return self.root + self.press_path


CONSUMER_BUREAU = ConsumerBureauSite()
RESERVE_BOARD = ReserveBoardSite()
