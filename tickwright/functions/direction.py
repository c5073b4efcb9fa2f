"""Price direction classes and champion/challenger model roles."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

DOWN, NEUTRAL, UP = -1, 0, 1
DIRECTION_NAMES = {DOWN: "DOWN", NEUTRAL: "NEUTRAL", UP: "UP"}

CHAMPION, CHALLENGER = "champion", "challenger"
VARIANTS = (CHAMPION, CHALLENGER)

# Relative price change that separates NEUTRAL from DOWN and UP, for hourly and four-day candles.
HOURLY_THRESHOLD = 0.005
SPARSE_THRESHOLD = 0.01


def classify_direction(change: Column, threshold: float = HOURLY_THRESHOLD) -> Column:
    """Map a relative change to a direction class. Upper bounds are inclusive; nulls propagate."""
    return (
        when(change <= -threshold, DOWN)
        .when(change <= threshold, NEUTRAL)
        .when(change > threshold, UP)
    )


def is_direction(value: Column) -> Column:
    """Whether a value is one of the three classes."""
    return value.isin(*DIRECTION_NAMES)


def direction_name(value: Column) -> Column:
    """Return the name of a direction class (DOWN, NEUTRAL or UP), or null for any other value."""
    return coalesce(
        *(when(value == code, name) for code, name in DIRECTION_NAMES.items())
    )
