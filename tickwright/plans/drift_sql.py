"""DuckDB reference SQL for the exact queries in ``drift``."""

from tickwright.plans.common_sql import LAST_HOUR_POINTS, all_finite, time_bucket
from tickwright.plans.monitoring_sql import PIVOTED_FIELDS
from tickwright.sources.schemas import MONITORED_FEATURES

_FEATURES = ", ".join(MONITORED_FEATURES)


def _feature_values(source: str, group_key: str = "0") -> str:
    """Return SQL that unpivots monitored features of complete rows, with ``group_key`` as ``part``."""
    return f"""
    SELECT * FROM (SELECT {group_key} AS part, {_FEATURES} FROM {source}
                   WHERE {all_finite(MONITORED_FEATURES)})
    UNPIVOT (value FOR feature IN ({_FEATURES}))"""


def _chi_square_tail(statistic: str, degrees_of_freedom: str) -> str:
    """Return SQL for the upper-tail probability, using the incomplete gamma power series."""
    x = f"({statistic}) / 2"
    a = f"({degrees_of_freedom}) / 2"
    term = f"exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1))"
    return f"""
    CASE WHEN {statistic} = 0 THEN 1 WHEN {statistic} > 200 THEN 0
         ELSE 1 - list_sum([{term} FOR k IN range(400)]) END"""


def _drift_statistics(baseline: str, current: str) -> str:
    """Return SQL for all drift statistics and p-values per group and feature with enough rows."""
    return f"""
    WITH baseline AS ({baseline}), counts AS (
        SELECT part, feature, value, count(*) FILTER (old) AS b, count(*) FILTER (NOT old) AS c
        FROM (SELECT *, true AS old FROM baseline UNION ALL SELECT *, false FROM ({current}))
        GROUP BY part, feature, value
    ), shares AS (
        SELECT *, sum(b) OVER whole AS n, sum(c) OVER whole AS m, b / n AS p, c / m AS q,
               (b + c) / (n + m) AS pooled,
               abs(sum(b) OVER rising / n - sum(c) OVER rising / m) AS gap,
               lead(value) OVER rising - value AS width
        FROM counts WINDOW whole AS (PARTITION BY part, feature), rising AS (whole ORDER BY value)
        QUALIFY n > 0 AND m >= 10
    ), measured AS (
        SELECT part, feature, n::BIGINT AS n_baseline, m::BIGINT AS n_current,
               count(*)::INT AS n_values, max(gap) AS ks,
               coalesce(sum(gap * width), 0) AS distance,
               if(min(b) > 0, sum(pow(c - m * p, 2) / nullif(m * p, 0)), NULL) AS pearson,
               max(if(pooled = 1, 0, abs(p - q) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))))
                   AS z,
               sqrt(greatest(0, sum(if(b > 0, p * ln(2 * p / (p + q)), 0)
                                    + if(c > 0, q * ln(2 * q / (p + q)), 0)) / 2)) AS js_distance,
               ks * ks * n * m / (n + m) AS ks_square
        FROM shares GROUP BY part, feature, n, m
    )
    SELECT *, distance / greatest(spread, 0.001) AS scaled_distance,
           if(ks_square < 0.01, 1,
              list_sum([2 * pow(-1, k - 1) * exp(-2 * k * k * ks_square) FOR k IN range(1, 100)]))
               AS ks_p_value,
           if(n_values > 2, 'chi_square', 'z') AS category_test,
           if(n_values > 2, coalesce({_chi_square_tail("pearson", "n_values - 1")}, 0),
              {_chi_square_tail("z * z", "1")}) AS category_p_value
    FROM measured
    JOIN (SELECT part, feature, stddev_pop(value) AS spread FROM baseline GROUP BY part, feature)
    USING (part, feature)"""


def _drift_results(stats_query: str) -> str:
    return f"""
    SELECT *, avg(drifted::INT) OVER (PARTITION BY part) AS drift_share
    FROM (
        SELECT *,
               CASE WHEN n_baseline <= 1000 THEN if(n_values > 5, 'ks', category_test)
                    ELSE if(n_values > 5, 'wasserstein', 'jensen_shannon') END AS test_name,
               CASE test_name WHEN 'ks' THEN ks_p_value WHEN 'wasserstein' THEN scaled_distance
                    WHEN 'jensen_shannon' THEN js_distance ELSE category_p_value END AS score,
               if(n_baseline <= 1000, score < 0.05, score >= 0.1) AS drifted
        FROM ({stats_query})
    )"""


def _direction_values(source: str, column: str) -> str:
    return f"""
    SELECT 0 AS part, unnest(['direction', 'is_up']) AS feature,
           unnest([{column}::DOUBLE, ({column} = 1)::DOUBLE]) AS value
    FROM {source} WHERE {column} IN (-1, 0, 1)"""


_RECENT_POINTS = f"({LAST_HOUR_POINTS})"
_POOLED_STATS = _drift_statistics(
    _feature_values("training_rows"), _feature_values(_RECENT_POINTS)
)
_TEST_RESULT_COLUMNS = "n_baseline, n_current, test_name, score, drifted"

KS_TESTS = f"""
SELECT feature, n_baseline, n_current, ks AS statistic, ks_p_value AS p_value,
       ks_p_value < 0.05 AS drifted
FROM ({_POOLED_STATS})"""

WASSERSTEIN_DISTANCES = f"""
SELECT feature, n_baseline, n_current, distance, scaled_distance AS score,
       scaled_distance >= 0.1 AS drifted
FROM ({_POOLED_STATS})"""

_DIRECTION_STATS = _drift_statistics(
    _direction_values("training_rows", "target"),
    _direction_values(_RECENT_POINTS, "prediction"),
)
DIRECTION_TESTS = f"""
SELECT feature, n_values, category_test AS test_name, if(n_values > 2, pearson, z) AS statistic,
       category_p_value AS p_value, js_distance, category_p_value < 0.05 AS test_drifted,
       js_distance >= 0.1 AS js_drifted
FROM ({_DIRECTION_STATS})"""

FEATURE_DRIFT_RESULTS = (
    f"SELECT feature, {_TEST_RESULT_COLUMNS} FROM ({_drift_results(_POOLED_STATS)})"
)

_RECENT_EXPORT = f"""(
    SELECT * FROM ({PIVOTED_FIELDS})
    WHERE ts > (SELECT max(ts) FROM point_fields) - INTERVAL 60 MINUTE
)"""
_EXPORT_STATS = _drift_statistics(
    _feature_values("training_rows"), _feature_values(_RECENT_EXPORT)
)
EXPORT_DRIFT_RESULTS = (
    f"SELECT feature, {_TEST_RESULT_COLUMNS} FROM ({_drift_results(_EXPORT_STATS)})"
)

_ASSET_STATS = _drift_statistics(
    _feature_values("training_rows", "crypto_id"),
    _feature_values(_RECENT_POINTS, "crypto_id"),
)
ASSET_DRIFT_RESULTS = f"""
SELECT part AS crypto_id, feature, {_TEST_RESULT_COLUMNS}, drift_share FROM ({_drift_results(_ASSET_STATS)})"""

_HOUR = time_bucket("ts", 3600)
_HOURLY_STATS = _drift_statistics(
    _feature_values(
        "training_rows", f"unnest((SELECT list(DISTINCT {_HOUR}) FROM price_points))"
    ),
    _feature_values("price_points", _HOUR),
)
HOURLY_DRIFT_RESULTS = f"""
SELECT part AS hour_start, feature, n_current, test_name, score, drifted, drift_share,
       drift_share >= 0.3 AS retrain_due
FROM ({_drift_results(_HOURLY_STATS)})"""

DRIFT_SUMMARY = f"""
SELECT CASE WHEN n = 0 THEN 'no_baseline' WHEN m < 10 THEN 'insufficient_data' ELSE 'ok' END
           AS status,
       n AS reference_samples, m AS production_samples, 5::BIGINT AS n_columns,
       if(status = 'ok', len(names), NULL) AS n_drifted_columns,
       n_drifted_columns / 5 AS drift_share, drift_share >= 0.5 AS dataset_drift_detected,
       if(status = 'ok', names, NULL) AS drifted_columns
FROM (
    SELECT (SELECT count(*) FROM training_rows WHERE {all_finite(MONITORED_FEATURES)}) AS n,
           (SELECT count(*) FROM {_RECENT_POINTS} WHERE {all_finite(MONITORED_FEATURES)}) AS m,
           coalesce(list(feature ORDER BY feature), []) AS names
    FROM ({FEATURE_DRIFT_RESULTS}) WHERE drifted
)"""
