"""Weather condition categories. Historical data uses WMO codes, while the live feed uses text labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive range of WMO weather codes for each condition.
CODE_RANGES = {
    "Clear": (0, 1),
    "Cloudy": (2, 3),
    "Fog": (45, 48),
    "Rain": (51, 67),
    "Snow": (71, 77),
    "Storm": (80, 99),
}
OTHER = "Other"
CLEAR = "Clear"
CONDITIONS = (*CODE_RANGES, OTHER)
BAD_CONDITIONS = ("Rain", "Snow", "Storm")

BAD_LIVE_CONDITIONS = ("Rain", "Snow", "Thunderstorm")
SEVERE_LIVE_CONDITIONS = ("Snow", "Thunderstorm")


def weather_condition(
    code_col: str = "weather_code", ranges: Mapping[str, tuple[int, int]] = CODE_RANGES
) -> Column:
    """Map a WMO code to its condition label, or to `Other` if the code is unknown or null."""
    labels = [
        F.when(F.col(code_col).between(low, high), label)
        for label, (low, high) in ranges.items()
    ]
    return F.coalesce(*labels, F.lit(OTHER))
