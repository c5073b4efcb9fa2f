"""Exact distribution of the two-sample Kolmogorov-Smirnov statistic for small samples.

Each split of n + m distinct values into two samples corresponds to a path through an n by m
lattice, and its statistic is the path's maximum distance from the diagonal (Hodges, 1958). The
calculation needs only the sample sizes and the statistic, so it runs on one row per test.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, greatest, when

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this sample size, the significant path counts in a lattice row fit in a double's range.
MAX_EXACT_ROWS = 10_000

_DECIMALS = 12
_MAX_PATH_COUNT = 2.0**990


def exact_ks_tail(n: Column, m: Column, statistic: Column) -> Column:
    """Apply ``ks_tail`` to columns, returning null if either sample exceeds ``MAX_EXACT_ROWS``."""
    scaled_stat = when(
        greatest(n, m) <= MAX_EXACT_ROWS, F.round(statistic * n * m).cast("bigint")
    )
    return arrow_udf(_ks_tail_udf, "double")(n, m, scaled_stat)


def ks_tail(n: int, m: int, scaled_stat: int) -> float:
    """Return the exact p-value P(D >= scaled_stat / (n * m)), rounded to 12 decimal places."""
    if scaled_stat <= 0:
        return 1.0
    n, m = max(n, m), min(n, m)
    # The Dvoretzky-Kiefer-Wolfowitz inequality, applied to each sample, bounds the p-value.
    if 4 * math.exp(
        -2 * (scaled_stat / (n * m) / (n**-0.5 + m**-0.5)) ** 2
    ) < 0.1 ** (_DECIMALS + 1):
        return 0.0

    # Row j counts the paths to each (i, j) that satisfy |i * m - j * n| < scaled_stat at every
    # step. Each row is rescaled so that its last count is _MAX_PATH_COUNT, and the scale factors
    # combine to give the fraction of all paths that stay within the bound.
    path_counts = np.full(1, _MAX_PATH_COUNT)
    row_start = 0
    log_factors = []
    for j in range(m + 1):
        low = max(0, (j * n - scaled_stat) // m + 1)
        high = min(n, (j * n + scaled_stat - 1) // m)
        incoming_counts = path_counts[low - row_start :]
        if low > high or not incoming_counts.any():
            return 1.0
        path_counts = np.full(high - low + 1, _MAX_PATH_COUNT)
        row_start = low
        cumulative_counts = np.cumsum(incoming_counts)
        scale = cumulative_counts[-1] / _MAX_PATH_COUNT
        path_counts[: len(incoming_counts)] = cumulative_counts / scale
        log_factors.append(math.log(scale * j / (n + j)) if j else 0.0)
    return max(0.0, round(-math.expm1(math.fsum(log_factors)), _DECIMALS))


def _ks_tail_udf(n: pa.Array, m: pa.Array, scaled_stat: pa.Array) -> pa.Array:
    inputs = list(zip(n.to_pylist(), m.to_pylist(), scaled_stat.to_pylist()))
    p_values = {args: ks_tail(*args) for args in set(inputs) if None not in args}
    return pa.array(map(p_values.get, inputs), pa.float64())
