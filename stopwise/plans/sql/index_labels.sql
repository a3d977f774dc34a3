WITH stops AS (
    SELECT 'train' AS source, * FROM model_stops WHERE stop_mainmode IS NOT NULL
    UNION ALL SELECT 'holdout', * FROM holdout_stops
), classes AS (
    SELECT stop_mainmode AS label, (row_number() OVER (ORDER BY stop_mainmode) - 1)::INT AS class_no
    FROM model_stops WHERE stop_mainmode IS NOT NULL GROUP BY stop_mainmode
)
SELECT source, stopid, stop_mainmode AS label, class_no AS label_index, classes.label AS decoded
FROM stops LEFT JOIN classes ON classes.label = stop_mainmode
