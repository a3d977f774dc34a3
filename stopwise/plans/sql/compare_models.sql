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
), scores AS (
    SELECT model, sum(tp) / max(n) AS accuracy, sum(coalesce(p, 0)) / k AS macro_precision,
        sum(coalesce(r, 0)) / k AS macro_recall, sum(coalesce(f1, 0)) / k AS macro_f1,
        sum((tp + fn) * coalesce(f1, 0)) / max(n) AS weighted_f1
    FROM (SELECT *, count(DISTINCT label) OVER () AS k FROM tallies) GROUP BY model, k
)
SELECT *, rank() OVER (PARTITION BY metric ORDER BY round(score, 9) DESC)::INT AS rank_no
FROM (UNPIVOT scores ON COLUMNS(* EXCLUDE (model)) INTO NAME metric VALUE score)
