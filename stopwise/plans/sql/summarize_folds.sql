WITH folds AS (
    SELECT DISTINCT trial_id, role, metric, fold, IF(isfinite(value), value, NULL) AS value
    FROM fold_metrics
)
SELECT trial_id, role, metric, count(value)::INT AS n_folds, avg(value) AS mean,
    stddev_samp(value) AS sd
FROM folds GROUP BY ALL
