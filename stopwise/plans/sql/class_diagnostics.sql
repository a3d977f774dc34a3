WITH counted AS (
    SELECT * FROM stop_predictions WHERE truth IS NOT NULL AND predicted IS NOT NULL
), labels AS (
    SELECT model, role, truth AS label FROM counted UNION SELECT model, role, predicted FROM counted
), tallies AS (
    SELECT model, role, label, count(*) AS n,
        count(*) FILTER (truth = label AND predicted = label) AS tp,
        count(*) FILTER (truth <> label AND predicted = label) AS fp,
        count(*) FILTER (truth = label AND predicted <> label) AS fn,
        count(*) FILTER (truth <> label AND predicted <> label) AS tn,
        tp / nullif(tp + fp, 0) AS p, tp / nullif(tp + fn, 0) AS r,
        IF(tp > 0, 2 * p * r / (p + r), NULL) AS f1
    FROM labels JOIN counted USING (model, role) GROUP BY model, role, label
)
SELECT model, role, label, tp, fp, fn, tn, p AS class_precision, r AS class_recall,
    tn / nullif(tn + fp, 0) AS specificity, tn / nullif(tn + fn, 0) AS npv, f1,
    (tp + fn) / n AS prevalence, tp / n AS detection_rate, (tp + fp) / n AS detection_prevalence,
    (r + specificity) / 2 AS balanced_accuracy
FROM tallies
