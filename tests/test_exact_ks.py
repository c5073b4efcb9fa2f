"""Test exact Kolmogorov-Smirnov p-values against enumeration, path counts and closed forms."""

import math
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest

from tests.support import run_duckdb_query, collect_records, table
from tickwright.drift.exact import ks_tail
from tickwright.plans import common_sql
from tickwright.plans.drift import drift_ks_small_sample
from tickwright.sources.schemas import MONITORED_FEATURES


def reference_ks_tail(n, m, gap):
    """Compute the KS p-value by counting in-band lattice paths with exact integer arithmetic."""
    path_counts = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            path_counts[j] = (path_counts[j] + (j and path_counts[j - 1])) * (
                abs(i * m - j * n) < gap
            )
    return float(1 - Fraction(path_counts[m], math.comb(n + m, m)))


@pytest.mark.parametrize(
    ("n", "m"), [(1, 1), (1, 10), (2, 7), (5, 5), (6, 10), (11, 4)]
)
def test_p_values_match_exhaustive_enumeration(n, m):
    max_gaps = [
        max(
            map(
                abs,
                accumulate(m if rank in sample_ranks else -n for rank in range(n + m)),
            )
        )
        for sample_ranks in map(set, combinations(range(n + m), n))
    ]
    for gap in range(n * m + 1):
        expected = sum(max_gap >= gap for max_gap in max_gaps) / len(max_gaps)
        assert ks_tail(n, m, gap) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("steps", [1, 30, 100, 190, 400, 780, 800, 10_000])
def test_largest_equal_size_samples_match_reflection_formula(steps):
    n = 10_000
    reflections = range(1, min(n // steps, 60) + 1)
    n_paths = 2 * sum(
        (-1) ** (k - 1) * math.comb(2 * n, n - k * steps) for k in reflections
    )
    expected = 1 if steps == 1 else Fraction(n_paths, math.comb(2 * n, n))
    assert ks_tail(n, n, steps * n) == pytest.approx(float(expected), abs=1e-11)


@pytest.mark.parametrize("statistic", [0.02, 0.1, 0.25, 0.6])
def test_unbalanced_sample_sizes_match_reference(statistic):
    n, m = 9973, 31
    gap = round(statistic * n * m)
    assert ks_tail(m, n, gap) == pytest.approx(reference_ks_tail(n, m, gap), abs=1e-11)


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_per_asset_ks_results_match_reference(spark, request, folder):
    folder, finite_filter = request.getfixturevalue(folder), common_sql.all_finite(
        MONITORED_FEATURES
    )
    baseline, current = (
        run_duckdb_query(f"FROM ({sql}) WHERE {finite_filter}", folder)
        .to_pandas()
        .groupby("crypto_id")
        for sql in ("FROM training_rows", common_sql.LAST_HOUR_POINTS)
    )
    results = collect_records(drift_ks_small_sample(spark, folder))
    assets = {
        asset for asset, rows in current if len(rows) >= 10 and asset in baseline.groups
    }
    assert len(results) == len(MONITORED_FEATURES) * len(assets) > 0
    for row in results:
        x, y = (
            np.sort(s.get_group(row["crypto_id"])[row["feature"]])
            for s in (baseline, current)
        )
        n, m, values = len(x), len(y), np.union1d(x, y)
        x_cumulative, y_cumulative = (
            sample.searchsorted(values, "right") for sample in (x, y)
        )
        gap = int(np.abs(x_cumulative * m - y_cumulative * n).max())
        assert (row["n_baseline"], row["n_current"], row["is_exact"]) == (n, m, True)
        assert row["statistic"] == pytest.approx(gap / (n * m))
        assert row["p_value"] == pytest.approx(reference_ks_tail(n, m, gap), abs=1e-11)
        assert row["drifted"] == (row["p_value"] < 0.05)
