"""DuckDB SQL that computes the expected results of the deterministic queries in ``training``."""

from tickwright.plans.common_sql import COMPLETE_ROWS, all_finite, direction_name
from tickwright.sources.schemas import MODEL_FEATURES

DATASET_SUMMARY = """
SELECT 'asset' AS row_kind, crypto_id, count(row_id) AS n_rows, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM assets LEFT JOIN training_rows USING (crypto_id) GROUP BY crypto_id
UNION ALL
SELECT 'total', '', count(*), min(ts), max(ts) FROM training_rows"""

CLASS_DISTRIBUTION = f"""
SELECT target::INT AS target, {direction_name("target")} AS label, n_rows,
       100 * n_rows / sum(n_rows) OVER () AS pct_rows, n_complete,
       100 * n_complete / nullif(sum(n_complete) OVER (), 0) AS pct_complete
FROM (SELECT target, count(*) AS n_rows,
             count(*) FILTER ({all_finite(MODEL_FEATURES)}) AS n_complete
      FROM training_rows WHERE target IN (-1, 0, 1) GROUP BY target)"""

TRAINING_MATRIX = f"""
SELECT row_id, [{", ".join(MODEL_FEATURES)}] AS features, target FROM ({COMPLETE_ROWS})"""

CHRONOLOGICAL_SPLIT = f"""
SELECT row_id, ts, target,
       if(newer < (n * if(n < 100, 15, 20) + 99) // 100, 'test', 'train') AS split_name
FROM (SELECT *, rank() OVER (ORDER BY ts DESC) - 1 AS newer, count(*) OVER () AS n
      FROM ({COMPLETE_ROWS}))"""

_STANDARDIZED = ", ".join(
    f"coalesce(({col} - avg({col}) OVER ()) / nullif(stddev_pop({col}) OVER (), 0), 0) AS {col}"
    for col in MODEL_FEATURES
)
STANDARDIZED_FEATURES = f"SELECT row_id, {_STANDARDIZED} FROM ({COMPLETE_ROWS})"

CLASS_WEIGHTS = f"""
SELECT row_id, target,
       count(*) OVER () / count(DISTINCT target) OVER () / count(*) OVER (PARTITION BY target)
           AS weight
FROM ({COMPLETE_ROWS})"""
