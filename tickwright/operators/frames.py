"""Rolling sums, means and standard deviations over a series.

Spark evaluates a sliding frame from scratch for every row, which is most of the cost of a feature
profile. Here frames are assembled from blocks of five rows, each computed once and then looked up
with ``lag``. Nulls propagate, so a result is null unless its frame is full and contains no nulls.

To avoid catastrophic cancellation, values are expressed as offsets from the latest value in their
block, and that value as a shift from the current one. This preserves precision and gives exactly 0
for equal values.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt

from tickwright.functions.numeric import without_whole_stage_codegen

_BLOCK_ROWS = 5


class WindowFrames:
    """Builds rolling expressions over one window, which ``add`` then applies to a DataFrame.

    Frames are row-based, not time-based, and end at the current row.
    """

    def __init__(self, window: WindowSpec):
        self._window = window
        self._within_blocks: dict[str, Column] = {}
        self._blocks: dict[str, Column] = {}
        self._across_blocks: dict[str, Column] = {}

    def earlier(self, column: str, lag: int) -> Column:
        """Return ``column`` lagged by ``lag`` rows."""
        return col(self._lagged(self._across_blocks, column, lag))

    def sum(self, column: str, n_rows: int) -> Column:
        """Return the rolling sum of the last ``n_rows`` values."""
        block_sums = (
            self._block(f"sum_{column}", self._members(column, size), lag)
            for lag, size in _split_frame_into_blocks(n_rows)
        )
        return expr(" + ".join(block_sums))

    def mean(self, column: str, n_rows: int) -> Column:
        """Return the rolling mean of the last ``n_rows`` values."""
        return self.sum(column, n_rows) / n_rows

    def deviation(self, column: str, n_rows: int, *, sample: bool) -> Column:
        """Return the sample or population standard deviation of the last ``n_rows`` values."""
        # With offsets x and a block's shift s, the terms are sum(x + s) and sum((x + s)^2).
        sums, squares = [], []
        for lag, size in _split_frame_into_blocks(n_rows):
            offsets, shift = self._offsets(column, size), self._shift(column, lag)
            block_sum = self._block(f"offsets_{column}", offsets, lag)
            block_squares = self._block(
                f"squares_{column}", [f"{x} * {x}" for x in offsets], lag
            )
            sums.append(f"{block_sum} + {size} * {shift}")
            squares.append(
                f"{block_squares} + {shift} * (2 * {block_sum} + {size} * {shift})"
            )
        sum_sq_dev = f"{' + '.join(squares)} - pow({' + '.join(sums)}, 2) / {n_rows}"
        return sqrt(
            expr(sum_sq_dev)
            / without_whole_stage_codegen(lit(n_rows - 1 if sample else n_rows))
        )

    def fading_mean_offset(self, column: str, n_rows: int) -> Column:
        """Return a weighted mean of the last ``n_rows`` values, minus the current value.

        Weights decay exponentially from 1 on the current row to 1/e on the oldest row.
        """
        weights = [math.exp(-lag / (n_rows - 1)) for lag in range(n_rows)]
        terms = []
        for lag, size in _split_frame_into_blocks(n_rows):
            weighted = [
                f"{w}D * {x}" for w, x in zip(weights, self._offsets(column, size))
            ]
            block = self._block(f"faded_{n_rows}_{column}", weighted, lag)
            shifted = f"{block} + {sum(weights[:size])}D * {self._shift(column, lag)}"
            terms.append(f"{weights[lag]}D * ({shifted})")
        return expr(" + ".join(terms)) / sum(weights)

    def add(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add ``columns`` to ``df``; they may use any of the expressions built so far."""
        helper_stages = (self._within_blocks, self._blocks, self._across_blocks)
        for stage in (*helper_stages, columns):
            df = df.withColumns(stage)
        return df.drop(*(name for stage in helper_stages for name in stage))

    def _members(self, column: str, size: int) -> list[str]:
        return [self._lagged(self._within_blocks, column, lag) for lag in range(size)]

    def _offsets(self, column: str, size: int) -> list[str]:
        return [f"({lagged} - {column})" for lagged in self._members(column, size)]

    def _shift(self, column: str, lag: int) -> str:
        return f"({self._lagged(self._across_blocks, column, lag)} - {column})"

    def _block(self, prefix: str, terms: list[str], lag: int) -> str:
        """Register a column with the sum of ``terms`` lagged by ``lag`` rows; return its name."""
        name = f"_{prefix}_{len(terms)}"
        if name not in self._blocks:
            self._blocks[name] = expr(" + ".join(terms))
        return self._lagged(self._across_blocks, name, lag)

    def _lagged(self, stage: dict[str, Column], column: str, lag: int) -> str:
        if lag == 0:
            return column
        name = f"_{column}_lag_{lag}"
        if name not in stage and name not in self._within_blocks:
            stage[name] = F.lag(column, lag).over(self._window)
        return name


def _split_frame_into_blocks(n_rows: int) -> list[tuple[int, int]]:
    """Return the lag of the latest row and the size for each block in a frame."""
    return [
        (lag, min(_BLOCK_ROWS, n_rows - lag)) for lag in range(0, n_rows, _BLOCK_ROWS)
    ]
