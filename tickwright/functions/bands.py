"""Dashboard colour thresholds for RSI and latency."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


@dataclass(frozen=True)
class ColorThresholds:
    """A base colour and (threshold, colour) steps in ascending order."""

    lowest: str
    steps: tuple[tuple[float, str], ...]

    def of(self, value: Column) -> Column:
        """Return the colour for a value, treating each threshold as an inclusive lower bound."""
        cases_desc = (
            when(value >= threshold, colour)
            for threshold, colour in reversed(self.steps)
        )
        return coalesce(*cases_desc, when(value.isNotNull(), self.lowest))


RSI_SIGNAL = ColorThresholds("red", ((30, "yellow"), (70, "green")))
RSI_GAUGE = ColorThresholds("blue", ((30, "green"), (50, "yellow"), (70, "red")))
LATENCY_SECONDS = ColorThresholds("green", ((0.05, "yellow"), (0.1, "red")))
