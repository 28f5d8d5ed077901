"""Classification scales for the air-quality index (AQI). A null or NaN AQI gets a null label."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

from hazecast.functions.numbers import as_column

# The alerting scale: each threshold is the inclusive lower bound of the next level.
HAZARD_THRESHOLDS = (100, 150, 200)
HAZARD_LEVELS = ("Good", "Moderate", "Unhealthy", "Very Unhealthy")
ALERT_THRESHOLD = HAZARD_THRESHOLDS[0]

# The display scale and its colours.
CATEGORY_THRESHOLDS = (50, 100, 150, 200, 300)
CATEGORIES = (
    "Good",
    "Moderate",
    "Unhealthy for Sensitive Groups",
    "Unhealthy",
    "Very Unhealthy",
    "Hazardous",
)
CATEGORY_COLORS = ("#00e676", "#ffeb3b", "#ff9800", "#f44336", "#9c27b0", "#7b1fa2")

# The published bounds are fixed multiples of the prediction, not a statistical interval.
BAND_FACTORS = {"confidence_lower": 0.85, "confidence_upper": 1.15}


def label_by_thresholds(
    aqi: Column | str, thresholds: Sequence[float], labels: Sequence
) -> Column:
    """Return the label of the first threshold above ``aqi``, or the last label if there is none."""
    aqi = as_column(aqi)
    label_expr = when(aqi.isNull() | isnan(aqi), None)
    for threshold, label in zip(thresholds, labels[:-1], strict=True):
        label_expr = label_expr.when(aqi < threshold, label)
    return label_expr.otherwise(labels[-1])


def hazard_level(
    aqi: Column | str, thresholds: Sequence[float] = HAZARD_THRESHOLDS
) -> Column:
    return label_by_thresholds(aqi, thresholds, HAZARD_LEVELS)


def category(aqi: Column | str) -> Column:
    return label_by_thresholds(aqi, CATEGORY_THRESHOLDS, CATEGORIES)


def get_category_color(aqi: Column | str) -> Column:
    return label_by_thresholds(aqi, CATEGORY_THRESHOLDS, CATEGORY_COLORS)


def compute_prediction_bounds(prediction: Column | str) -> dict[str, Column]:
    """Return the lower and upper prediction bounds, keyed by column name."""
    return {
        name: as_column(prediction) * factor for name, factor in BAND_FACTORS.items()
    }
