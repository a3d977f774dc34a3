SELECT scored_at::DATE AS scored_on, model, role, truth, predicted, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY scored_on, model, role, truth) AS truth_share
FROM stop_predictions WHERE truth IS NOT NULL AND predicted IS NOT NULL
GROUP BY scored_on, model, role, truth, predicted
