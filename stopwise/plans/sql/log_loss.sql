WITH scores AS (
    SELECT stopid, model, weight, class_labels, stop_mainmode AS truth,
        IF(len(probability) > 0 AND len(probability) = len(class_labels)
            AND len([p FOR p IN probability IF isfinite(p)]) = len(probability),
            probability, NULL) AS usable
    FROM stop_scores LEFT JOIN saved_models USING (model) LEFT JOIN stop_truths USING (stopid)
), losses AS (
    SELECT model, weight, usable[list_position(class_labels, truth)] AS p,
        IF(truth IS NULL OR p IS NULL, NULL, -ln(greatest(p, 1e-16))) AS loss,
        loss IS NOT NULL AND weight > 0 AND isfinite(weight) AS weighs
    FROM scores
)
SELECT model, count(*) AS n_rows, count(loss) AS n_scored, avg(loss) AS log_loss,
    sum(weight * loss) FILTER (weighs) / sum(weight) FILTER (weighs) AS weighted_log_loss
FROM losses GROUP BY model
