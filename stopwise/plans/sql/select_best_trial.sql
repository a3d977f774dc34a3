WITH folds AS (
    SELECT DISTINCT trial_id, role, metric, fold, IF(isfinite(value), value, NULL) AS value
    FROM fold_metrics
), scored AS (
    SELECT search_id, objective, trial_id, trial_no, model, avg(value) AS score, count(*)::INT AS n_folds
    FROM tuning_trials JOIN folds USING (trial_id)
    WHERE role = 'validation' AND metric = objective AND value IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (n_folds), count(*) OVER (PARTITION BY search_id, objective) AS n_scored
FROM scored
QUALIFY row_number() OVER (PARTITION BY search_id, objective
    ORDER BY round(score, 9) * IF(objective = 'mlogloss', 1, -1), trial_no, trial_id) = 1
