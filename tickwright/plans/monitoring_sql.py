"""Expected results of the queries in ``monitoring``, in DuckDB SQL."""

from tickwright.plans.common_sql import LAST_HOUR_POINTS, time_bucket, direction_name

SELECTED_SERIES = f"""
SELECT seq, ts, 'crypto_price' AS measurement, crypto_id, field, value
FROM (SELECT * REPLACE (prediction::DOUBLE AS prediction) FROM ({LAST_HOUR_POINTS}))
UNPIVOT (value FOR field IN (price, sma_5, sma_15, rsi, prediction))"""

PIVOTED_FIELDS = """
SELECT *, price + rsi + sma_5 + volatility_5 + momentum_5 IS NOT NULL AS is_complete
FROM (
    SELECT coalesce(crypto_id, '') AS crypto_id, ts,
           arg_max(value, seq) FILTER (field = 'price') AS price,
           arg_max(value, seq) FILTER (field = 'rsi') AS rsi,
           arg_max(value, seq) FILTER (field = 'sma_5') AS sma_5,
           arg_max(value, seq) FILTER (field = 'volatility') AS volatility_5,
           arg_max(value, seq) FILTER (field = 'momentum') AS momentum_5
    FROM point_fields WHERE measurement IN ('crypto_price', 'crypto_indicators') GROUP BY 1, 2
)"""

BUCKET_MEANS = f"""
SELECT crypto_id, {time_bucket("ts", 300, 1)} AS bucket_end, count(*) AS n_points, avg(price) AS price,
       avg(sma_5) AS sma_5, avg(sma_15) AS sma_15, avg(rsi) AS rsi
FROM price_points GROUP BY 1, 2"""

LATEST_SIGNALS = f"""
SELECT crypto_id, last(rsi ORDER BY ts, seq) FILTER (rsi IS NOT NULL) AS rsi,
       max(ts) FILTER (rsi IS NOT NULL) AS rsi_ts,
       last(prediction ORDER BY ts, seq) FILTER (prediction IS NOT NULL) AS prediction,
       max(ts) FILTER (prediction IS NOT NULL) AS prediction_ts
FROM ({LAST_HOUR_POINTS}) GROUP BY crypto_id"""

COLOR_BANDS = """
SELECT seq, crypto_id, ts,
       CASE WHEN rsi < 30 THEN 'red' WHEN rsi < 70 THEN 'yellow' WHEN rsi >= 70 THEN 'green' END
           AS rsi_signal_band,
       CASE WHEN rsi < 30 THEN 'blue' WHEN rsi < 50 THEN 'green' WHEN rsi < 70 THEN 'yellow'
            WHEN rsi >= 70 THEN 'red' END AS rsi_gauge_band,
       CASE WHEN latency_seconds < 0.05 THEN 'green' WHEN latency_seconds < 0.1 THEN 'yellow'
            WHEN latency_seconds >= 0.1 THEN 'red' END AS latency_band
FROM price_points"""

PREDICTION_DISTRIBUTION = """
SELECT *, n_predictions / sum(n_predictions) OVER (PARTITION BY row_kind, crypto_id) AS share
FROM (
    SELECT 'asset' AS row_kind, crypto_id, prediction_label, count(*) AS n_predictions
    FROM price_points GROUP BY ALL
    UNION ALL
    SELECT 'total', '', prediction_label, count(*) FROM price_points GROUP BY ALL
) WHERE prediction_label IS NOT NULL"""

TRAFFIC_SPLIT = """
SELECT *, (sum(n_predictions) OVER ())::BIGINT AS total_predictions,
       n_predictions / greatest(sum(n_predictions) OVER (), 1) AS actual_ratio
FROM (
    SELECT model_variant, count(*) FILTER (prediction_label = 'DOWN') AS n_down,
           count(*) FILTER (prediction_label = 'NEUTRAL') AS n_neutral,
           count(*) FILTER (prediction_label = 'UP') AS n_up,
           n_down + n_neutral + n_up AS n_predictions
    FROM (VALUES ('champion'), ('challenger')) variants(model_variant)
    LEFT JOIN price_points USING (model_variant) GROUP BY model_variant
)"""

LATENCY_HISTOGRAM = """
SELECT upper_bound,
       (SELECT count(*) FROM price_points WHERE latency_seconds <= upper_bound::DOUBLE)
           AS n_at_most,
       (SELECT count(latency_seconds) FROM price_points) AS n_total,
       (SELECT coalesce(sum(latency_seconds), 0) FROM price_points) AS sum_seconds
FROM unnest(['0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1.0', '+Inf']) bounds(upper_bound)"""

SLIDING_LATENCY = f"""
SELECT {time_bucket("ts", 15)} + to_seconds(15 * step) AS window_end, count(*) AS n_messages,
       avg(latency_seconds) AS mean_latency
FROM (SELECT ts, latency_seconds, unnest(range(1, 21)) AS step FROM price_points)
WHERE latency_seconds IS NOT NULL GROUP BY 1"""

SCRAPED_LATENCY = """
WITH scrapes AS (
    SELECT instance, ts,
           max(value) FILTER (metric = 'crypto_processing_latency_seconds_sum') AS seconds,
           max(value) FILTER (metric = 'crypto_processing_latency_seconds_count') AS messages
    FROM metric_samples
    WHERE crypto_id IS NULL AND prediction IS NULL AND model_variant IS NULL AND isfinite(value)
    GROUP BY instance, ts HAVING seconds IS NOT NULL AND messages IS NOT NULL
), increases AS (
    SELECT instance, ts, lag(ts) OVER w AS since,
           seconds < lag(seconds) OVER w OR messages < lag(messages) OVER w AS restarted,
           if(restarted, seconds, seconds - lag(seconds) OVER w) AS more_seconds,
           if(restarted, messages, messages - lag(messages) OVER w) AS more_messages
    FROM scrapes WINDOW w AS (PARTITION BY instance ORDER BY ts)
)
SELECT s.instance, s.ts, coalesce(sum(more_messages), 0) AS n_messages,
       coalesce(sum(more_seconds), 0) AS total_seconds,
       total_seconds / nullif(n_messages, 0) AS mean_latency
FROM scrapes s LEFT JOIN increases i
    ON i.instance = s.instance AND i.ts <= s.ts AND i.since > s.ts - INTERVAL 5 MINUTE
GROUP BY s.instance, s.ts"""

COUNTER_TOTALS = """
SELECT metric, coalesce(crypto_id, '') AS crypto_id, coalesce(model_variant, '') AS model_variant,
       coalesce(prediction, '') AS prediction,
       sum(if(value >= previous, value - previous, value)) AS total,
       count(*) FILTER (value < previous) AS n_resets,
       count(*) FILTER (previous IS NULL) AS n_series
FROM (
    SELECT *, lag(value) OVER (
        PARTITION BY instance, metric, crypto_id, model_variant, prediction ORDER BY ts
    ) AS previous
    FROM (SELECT DISTINCT * FROM metric_samples)
    WHERE isfinite(value) AND metric IN (
        'crypto_messages_processed_total', 'crypto_predictions_total', 'crypto_ab_predictions_total'
    )
) GROUP BY 1, 2, 3, 4"""

MARKET_PANELS = f"""
WITH written AS (
    SELECT crypto_id, field, ts, arg_max(value, seq) AS value,
           (SELECT epoch_us(max(ts)) FROM point_fields) - epoch_us(ts) AS age
    FROM point_fields WHERE measurement = 'crypto_price' AND crypto_id IS NOT NULL
    GROUP BY crypto_id, field, ts
), charts(panel, field) AS (
    VALUES ('prices', 'price'), ('moving_averages', 'price'), ('moving_averages', 'sma_5'),
           ('moving_averages', 'sma_15'), ('rsi_chart', 'rsi')
)
SELECT panel, crypto_id, field, {time_bucket("written.ts", 60, 1)} AS ts, avg(value) AS value,
       NULL::VARCHAR AS label
FROM written JOIN charts USING (field) WHERE age < 1800e6 GROUP BY 1, 2, 3, 4
UNION ALL
SELECT if(field = 'rsi', 'rsi_gauge', 'prediction'), crypto_id, field, ts, value,
       CASE WHEN field = 'prediction' THEN {direction_name("value")}
            WHEN value < 30 THEN 'red' WHEN value < 70 THEN 'yellow' ELSE 'green' END
FROM written WHERE field IN ('rsi', 'prediction') AND age < 3600e6
QUALIFY ts = max(ts) OVER (PARTITION BY crypto_id, field)"""


def _operations_panel(panel: str, metric: str, *group_by: str) -> str:
    labels = ", ".join(
        f"coalesce({name if name in group_by else 'NULL'}, '') AS {name}"
        for name in ("instance", "crypto_id", "model_variant", "prediction")
    )
    return f"""
    SELECT '{panel}' AS panel, {labels}, sum(value) AS value FROM newest
    WHERE metric = '{metric}' AND isfinite(value) GROUP BY 2, 3, 4, 5"""


OPERATIONS_PANELS = f"""
WITH newest AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts > (SELECT max(ts) FROM metric_samples) - INTERVAL 5 MINUTE
    QUALIFY ts = max(ts) OVER (PARTITION BY instance)
)
{_operations_panel("messages", "crypto_messages_processed_total", "instance", "crypto_id")}
UNION ALL {_operations_panel("prices", "crypto_current_price_usd", "instance", "crypto_id")}
UNION ALL {_operations_panel("buffer", "crypto_buffer_size", "instance", "crypto_id")}
UNION ALL {_operations_panel("rsi", "crypto_rsi_value", "instance", "crypto_id")}
UNION ALL {_operations_panel("model_ratio", "crypto_ab_model_ratio", "instance", "model_variant")}
UNION ALL {_operations_panel("predictions", "crypto_predictions_total", "prediction")}
UNION ALL {_operations_panel("traffic", "crypto_ab_predictions_total", "model_variant")}
UNION ALL {_operations_panel(
    "variant_predictions", "crypto_ab_predictions_total", "model_variant", "prediction"
)}
UNION ALL
SELECT 'latency', instance, '', '', '', avg(mean_latency) FROM ({SCRAPED_LATENCY})
WHERE mean_latency IS NOT NULL AND ts > (SELECT max(ts) FROM metric_samples) - INTERVAL 15 MINUTE
GROUP BY instance"""
