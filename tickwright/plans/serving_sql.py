"""Expected results of the model-independent queries in ``serving``, in DuckDB SQL."""

from tickwright.plans.common_sql import classify_direction

PREDICTION_OUTCOMES = f"""
WITH quotes AS (
    SELECT crypto_id, ts, min(seq) AS seq, arg_min(price, seq) AS price
    FROM price_points GROUP BY crypto_id, ts
)
SELECT p.seq, p.crypto_id, p.ts, model_variant, prediction, q.seq AS later_seq,
       q.price / nullif(p.price, 0) - 1 AS realised_change,
       {classify_direction("realised_change")} AS outcome, prediction = outcome AS is_correct
FROM price_points p
ASOF LEFT JOIN quotes q ON p.crypto_id = q.crypto_id AND p.ts + INTERVAL 1 HOUR <= q.ts
WHERE prediction IN (-1, 0, 1)"""

_LABELED_PREDICTIONS = (
    f"SELECT * FROM ({PREDICTION_OUTCOMES}) WHERE outcome IS NOT NULL"
)


def _class_scores(condition: str) -> str:
    return f"""
    SELECT label, hits / greatest(predicted, 1) AS precision_score,
           hits / greatest(support, 1) AS recall_score,
           if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score, support, hits
    FROM (
        SELECT label, count(*) FILTER (outcome = code) AS support,
               count(*) FILTER (prediction = code) AS predicted,
               count(*) FILTER (is_correct) AS hits
        FROM (VALUES (-1, 'DOWN'), (0, 'NEUTRAL'), (1, 'UP')) classes(code, label)
        LEFT JOIN judged ON code IN (outcome, prediction) AND {condition} GROUP BY label
    )"""


def _weighted_average(metric: str) -> str:
    return f"sum({metric}_score * support) / nullif(sum(support), 0)"


def _variant_metrics(variant: str, condition: str) -> str:
    return f"""
    SELECT '{variant}' AS model_variant, sum(support)::BIGINT AS n_judged,
           sum(hits) / nullif(sum(support), 0) AS accuracy,
           {_weighted_average("precision")} AS precision_weighted, {_weighted_average("recall")} AS recall_weighted,
           {_weighted_average("f1")} AS f1_weighted
    FROM ({_class_scores(condition)})"""


def _variant_accuracy_columns(variant: str) -> str:
    return f"""
    count(*) FILTER (model_variant = '{variant}') AS {variant}_judged,
    count(*) FILTER (model_variant = '{variant}' AND is_correct) AS {variant}_correct,
    {variant}_correct / nullif({variant}_judged, 0) AS {variant}_accuracy"""


VARIANT_METRICS = f"""
WITH judged AS ({_LABELED_PREDICTIONS})
{_variant_metrics("champion", "model_variant = 'champion'")}
UNION ALL {_variant_metrics("challenger", "model_variant = 'challenger'")}
UNION ALL {_variant_metrics("all", "true")}"""

CLASS_REPORT = f"""
WITH judged AS ({_LABELED_PREDICTIONS}), scores AS ({_class_scores("true")})
SELECT * EXCLUDE (hits) FROM scores
UNION ALL
SELECT 'macro', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM scores
UNION ALL
SELECT 'weighted', coalesce({_weighted_average("precision")}, 0), coalesce({_weighted_average("recall")}, 0),
       coalesce({_weighted_average("f1")}, 0), sum(support)::BIGINT
FROM scores"""

PROMOTION_DECISION = f"""
SELECT {_variant_accuracy_columns("champion")}, {_variant_accuracy_columns("challenger")},
       coalesce(challenger_accuracy > champion_accuracy, false) AS promoted
FROM ({_LABELED_PREDICTIONS})"""
