WITH counted AS (
    SELECT * FROM stop_predictions WHERE truth IS NOT NULL AND predicted IS NOT NULL
), labels AS (
    SELECT model, role, truth AS label FROM counted UNION SELECT model, role, predicted FROM counted
), cells AS (
    SELECT model, role, a.label AS truth, b.label AS predicted
    FROM labels a JOIN labels b USING (model, role)
)
SELECT model, role, truth, predicted, count(stopid) AS n_rows
FROM cells LEFT JOIN counted USING (model, role, truth, predicted) GROUP BY ALL
