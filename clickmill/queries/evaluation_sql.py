"""DuckDB reference SQL for the ``evaluation`` queries."""

_VALID_PREDICTIONS = "SELECT * FROM prediction_log WHERE converted IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)"

THRESHOLD_METRICS = f"""
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tn / nullif(tn + fn, 0) AS precision_0,
       tp / greatest(tp + fp, 1) AS precision_1, tp / nullif(tp + fn, 0) AS recall_1
FROM (
    SELECT model_id, data_set, threshold,
           count(*) FILTER (score >= threshold AND converted = 1) AS tp,
           count(*) FILTER (score >= threshold AND converted = 0) AS fp,
           count(*) FILTER (score < threshold AND converted = 1) AS fn,
           count(*) FILTER (score < threshold AND converted = 0) AS tn
    FROM (SELECT *, unnest([0.5, 0.8]::DOUBLE[]) AS threshold FROM ({_VALID_PREDICTIONS}))
    GROUP BY model_id, data_set, threshold
)
"""

# Compute AUC with the rank-sum (Mann-Whitney U) formula, assigning tied scores their average rank.
EXACT_AUC = f"""
SELECT model_id, data_set, positives, negatives,
       (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT model_id, data_set, count(*) FILTER (converted = 1) AS positives,
           count(*) FILTER (converted = 0) AS negatives, sum(mean_rank * converted) AS rank_sum
    FROM (
        SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank FROM ({_VALID_PREDICTIONS})
        WINDOW upwards AS (PARTITION BY model_id, data_set ORDER BY score)
    ) GROUP BY ALL
)
"""

ROC_POINTS = f"""
SELECT DISTINCT model_id, data_set, score AS threshold, tp, fp, tp / nullif(positives, 0) AS tpr,
       fp / nullif(negatives, 0) AS fpr, tp / (tp + fp) AS precision_1
FROM (
    SELECT *, (sum(converted) OVER downwards)::BIGINT AS tp, (sum(1 - converted) OVER downwards)::BIGINT AS fp,
           sum(converted) OVER whole AS positives, sum(1 - converted) OVER whole AS negatives
    FROM ({_VALID_PREDICTIONS})
    WINDOW whole AS (PARTITION BY model_id, data_set),
           downwards AS (PARTITION BY model_id, data_set ORDER BY score DESC)
)
"""
