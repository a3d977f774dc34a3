WITH folds AS (
    SELECT DISTINCT trial_id, role, metric, fold, IF(isfinite(value), value, NULL) AS value
    FROM fold_metrics
)
SELECT trial_id, search_id, trial_no, model,
    avg(value) FILTER (role = 'validation' AND metric = 'accuracy') AS accuracy,
    avg(value) FILTER (role = 'validation' AND metric = 'macro_f1') AS macro_f1,
    avg(value) FILTER (role = 'validation' AND metric = 'weighted_f1') AS weighted_f1,
    avg(value) FILTER (role = 'validation' AND metric = 'macro_precision') AS macro_precision,
    avg(value) FILTER (role = 'validation' AND metric = 'macro_recall') AS macro_recall,
    avg(value) FILTER (role = 'validation' AND metric = 'mlogloss') AS mlogloss,
    coalesce(accuracy, macro_f1, weighted_f1, macro_precision, macro_recall, mlogloss) IS NULL
        AS failed
FROM tuning_trials LEFT JOIN folds USING (trial_id) GROUP BY trial_id, search_id, trial_no, model
