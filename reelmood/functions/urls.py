"""Build, classify and parse URLs for the crawled sites."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, when

BUDGETS = "budgets"
SEARCH = "search"
DETAIL = "detail"
REVIEWS = "reviews"
OTHER = "other"


@dataclass(frozen=True)
class Sites:
    """URL configuration for the budget lists and the film database.

    ``search`` and ``reviews`` are host-relative URL templates, including any query parameters. Their ``{}``
    placeholders take the unescaped film name and the title id, respectively.
    """

    budget_lists: str = "http://ledger.example/budgets/"
    films: str = "http://films.example"
    search: str = "/find?q={}&s=tt"
    reviews: str = "/title/{}/reviews"

    def is_kind(self, url: Column, kind: str) -> Column:
        """Check whether ``url`` matches the page kind. The prefix check enables Parquet predicate pushdown."""
        prefix, pattern = self._shape(kind)
        return url.startswith(prefix) & url.rlike(pattern)

    def kind(self, url: Column) -> Column:
        """Classify a URL as ``budgets``, ``search``, ``detail``, ``reviews`` or ``other``."""
        cases = (
            when(self.is_kind(url, kind), kind)
            for kind in (BUDGETS, SEARCH, DETAIL, REVIEWS)
        )
        return coalesce(*cases, lit(OTHER))

    def subject(self, url: Column, kind: str) -> Column:
        """Extract the search term or title id from a URL of the given kind."""
        return regexp_extract(url, self._shape(kind)[1], 1)

    def search_url(self, name: Column) -> Column:
        """Build the search URL for a film name."""
        return self._filled(self.search, name)

    def link_url(self, href: Column) -> Column:
        """Build an absolute URL from a host-relative link on the film site."""
        return concat(lit(self.films), href)

    def reviews_url(self, title_id: Column) -> Column:
        """Build the reviews URL for a title id."""
        return self._filled(self.reviews, title_id)

    def _filled(self, template: str, value: Column) -> Column:
        prefix, suffix = template.split("{}")
        return concat(lit(self.films + prefix), value, lit(suffix))

    def _around(self, template: str, capture_group: str) -> tuple[str, str]:
        prefix, suffix = template.split("{}")
        return self.films + prefix, capture_group + re.escape(suffix)

    def _shape(self, kind: str) -> tuple[str, str]:
        prefix, suffix_pattern = {
            BUDGETS: (self.budget_lists, "(.*)"),
            SEARCH: self._around(self.search, "(.*)"),
            DETAIL: (f"{self.films}/title/", r"([^/]+)/(?:\?.*)?"),
            REVIEWS: self._around(self.reviews, "([^/]+)"),
        }[kind]
        return prefix, rf"(?s)\A{re.escape(prefix)}{suffix_pattern}\z"


DEFAULT_SITES = Sites()
