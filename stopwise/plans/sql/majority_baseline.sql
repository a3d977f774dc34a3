WITH classes AS (
    SELECT stop_mainmode AS label, count(*) AS n FROM model_stops
    WHERE stop_mainmode IS NOT NULL GROUP BY label
), answered AS (
    SELECT (SELECT label FROM classes ORDER BY n DESC, label LIMIT 1) AS majority_label,
        stop_mainmode AS truth
    FROM holdout_stops
)
SELECT majority_label, count(truth) AS n_rows,
    (count(DISTINCT truth) FILTER (truth <> majority_label) + 1)::INT AS n_classes,
    avg((truth = majority_label)::INT) AS accuracy, accuracy / n_classes AS macro_precision,
    (accuracy > 0)::INT / n_classes AS macro_recall,
    2 * accuracy / (1 + accuracy) / n_classes AS macro_f1
FROM answered GROUP BY majority_label
