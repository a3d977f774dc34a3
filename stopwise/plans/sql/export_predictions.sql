WITH scores AS (
    SELECT stopid, model, weight, class_labels, stop_mainmode AS truth,
        IF(len(probability) > 0 AND len(probability) = len(class_labels)
            AND len([p FOR p IN probability IF isfinite(p)]) = len(probability),
            probability, NULL) AS usable
    FROM stop_scores LEFT JOIN saved_models USING (model) LEFT JOIN stop_truths USING (stopid)
)
SELECT stopid, model, truth, class_labels[list_position(usable, list_max(usable))] AS predicted,
    list_max(usable) AS top_probability, predicted = truth AS correct
FROM scores
