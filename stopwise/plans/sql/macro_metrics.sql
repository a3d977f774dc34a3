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
SELECT model, role, 'all_zero' AS convention, k::INT AS n_classes,
    sum(coalesce(p, 0)) / k AS macro_precision, sum(coalesce(r, 0)) / k AS macro_recall,
    sum(coalesce(f1, 0)) / k AS macro_f1
FROM (SELECT *, count(DISTINCT label) OVER () AS k FROM tallies) GROUP BY model, role, k
UNION ALL
SELECT model, role, 'truth_zero', count(*)::INT, avg(coalesce(p, 0)), avg(r), avg(coalesce(f1, 0))
FROM tallies WHERE tp + fn > 0 GROUP BY model, role
UNION ALL
SELECT model, role, 'skip', count(*)::INT, avg(p), avg(r), avg(f1) FROM tallies GROUP BY model, role
