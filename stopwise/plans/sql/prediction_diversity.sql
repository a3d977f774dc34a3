WITH counted AS (
    SELECT * FROM stop_predictions
    WHERE truth IS NOT NULL AND predicted IS NOT NULL AND role = 'validation' AND fold IS NOT NULL
), recalls AS (
    SELECT model, fold, label,
        coalesce(100 * avg((predicted = label)::INT) FILTER (truth = label), 0) AS recall
    FROM (SELECT DISTINCT model, truth AS label FROM counted) JOIN counted USING (model)
    GROUP BY model, fold, label
), ranges AS (
    SELECT model, fold, count(*) AS k, min(recall) AS low, max(recall) AS high FROM recalls GROUP BY ALL
), answers AS (
    SELECT model, fold, count(*) AS n_answers, 100 * max(n) / sum(n) AS majority
    FROM (SELECT model, fold, predicted, count(*) AS n FROM counted GROUP BY ALL) GROUP BY ALL
)
SELECT model, count(*)::INT AS n_folds, max(k)::INT AS n_classes,
    round_even(avg(n_answers), 0)::INT AS classes_predicted, avg(low) AS recall_min_pct,
    avg(high) AS recall_max_pct, avg(majority) AS majority_pct
FROM ranges JOIN answers USING (model, fold) GROUP BY model
