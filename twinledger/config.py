"""Settings of one reconciliation: which site and tenant, which window, which rules."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql.types import DataType, DoubleType

from twinledger.functions.dates import trailing_window
from twinledger.functions.labels import LABEL_RULES, LEGACY_LABEL_RULES, Rule
from twinledger.functions.numbers import METRIC_TYPE
from twinledger.operators.filters import Filter

# The report filters of the daily comparison: hotels in the US or Canada, the Main program, and
# no SEO placement (a null placement is kept).
DEFAULT_FEED_FILTERS: tuple[Filter, ...] = (
    Filter("hotel_country", "in", "US,CA"),
    Filter("channel", "=", "Main"),
    Filter("placement", "!=", "SEO"),
)

# Warehouse hotels are kept by their alpha-3 country code.
DEFAULT_WAREHOUSE_COUNTRIES: tuple[str, ...] = ("USA", "CAN")


@dataclass(frozen=True)
class ReconcileConfig:
    """Everything that decides a comparison's rows.

    ``start`` and ``end`` are inclusive.  ``label_rules`` rewrite upper-cased labels on both sides;
    ``metric_type`` is exact decimal by default and double for the legacy behaviour.  ``metrics`` are compared; ``consumedRevenue``
    can be added.
    """

    site_id: int
    company_group_id: int
    start: dt.date
    end: dt.date
    feed_filters: tuple[Filter, ...] = DEFAULT_FEED_FILTERS
    warehouse_countries: tuple[str, ...] = DEFAULT_WAREHOUSE_COUNTRIES
    excluded_channel: str = "SEO"
    label_rules: tuple[Rule, ...] = LABEL_RULES
    metric_type: DataType = field(default=METRIC_TYPE)
    tolerance: str = "0.01"
    metrics: tuple[str, ...] = ("bookings", "roomNights", "revenue")

    @classmethod
    def trailing(cls, site_id: int, company_group_id: int, as_of: dt.date | str, days: int = 30,
                 **kwargs: object) -> "ReconcileConfig":
        """The window of ``days`` days ending the day before ``as_of``."""
        start, end = trailing_window(as_of, days)
        return cls(site_id, company_group_id, start, end, **kwargs)

    def with_window(self, start: dt.date, end: dt.date) -> "ReconcileConfig":
        return replace(self, start=start, end=end)

    def legacy(self) -> "ReconcileConfig":
        """The original job's semantics: pattern label rule and floating-point metrics."""
        return replace(self, label_rules=LEGACY_LABEL_RULES, metric_type=DoubleType())
