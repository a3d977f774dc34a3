WITH classes AS (
    SELECT stop_mainmode AS label, count(*) AS n FROM model_stops
    WHERE stop_mainmode IS NOT NULL GROUP BY label
), weights AS (
    SELECT label, n AS class_rows, sum(n) OVER () / (count(*) OVER () * n) AS balanced_weight,
        median(n) OVER () / n AS median_weight
    FROM classes
)
SELECT stopid, weights.* FROM model_stops JOIN weights ON label = stop_mainmode
