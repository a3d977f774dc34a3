WITH counted AS (
    SELECT * FROM stop_predictions WHERE truth IS NOT NULL AND predicted IS NOT NULL AND role = 'test'
), labels AS (
    SELECT model, truth AS label FROM counted UNION SELECT model, predicted FROM counted
), tallies AS (
    SELECT model, label, count(*) AS n,
        count(*) FILTER (truth = label AND predicted = label) AS tp,
        count(*) FILTER (truth <> label AND predicted = label) AS fp,
        count(*) FILTER (truth = label AND predicted <> label) AS fn,
        count(*) FILTER (truth <> label AND predicted <> label) AS tn,
        tp / nullif(tp + fp, 0) AS p, tp / nullif(tp + fn, 0) AS r,
        IF(tp > 0, 2 * p * r / (p + r), NULL) AS f1
    FROM labels JOIN counted USING (model) GROUP BY model, label
), cells AS (
    SELECT a.model, a.label, b.label AS answer, count(stopid) AS n_rows
    FROM labels a JOIN labels b USING (model)
    LEFT JOIN counted c ON c.model = a.model AND truth = a.label AND predicted = b.label GROUP BY ALL
), matrix AS (
    SELECT model, label, list(n_rows ORDER BY answer) AS confusion_row FROM cells GROUP BY ALL
)
SELECT model, label, confusion_row, p AS class_precision, r AS class_recall, f1,
    sum(tp) OVER same / n AS accuracy, accuracy AS micro_f1, avg(f1) OVER same AS macro_f1,
    avg(r) OVER same AS balanced_accuracy
FROM tallies JOIN matrix USING (model, label) WINDOW same AS (PARTITION BY model)
