"""Column expressions shared by the operators."""

from towerlens.functions.calendar import iso_week_period, month_start, monday, weeks_between, year_start
from towerlens.functions.codes import canonical_band, fold_text, round_to_base, site_key
from towerlens.functions.geo import haversine_km

__all__ = [
    "canonical_band",
    "fold_text",
    "haversine_km",
    "iso_week_period",
    "monday",
    "month_start",
    "round_to_base",
    "site_key",
    "weeks_between",
    "year_start",
]
