WITH folds AS (
    SELECT DISTINCT trial_id, role, metric, fold, IF(isfinite(value), value, NULL) AS value
    FROM fold_metrics
)
SELECT trial_id, metric, avg(value) FILTER (role = 'train') AS train_mean,
    avg(value) FILTER (role = 'validation') AS validation_mean,
    100 * (train_mean - validation_mean) AS gap_points
FROM folds WHERE metric IN ('accuracy', 'macro_f1') GROUP BY trial_id, metric
HAVING gap_points IS NOT NULL
