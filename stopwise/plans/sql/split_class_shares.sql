WITH classes AS (
    SELECT stop_mainmode AS label, count(*) AS n FROM model_stops
    WHERE stop_mainmode IS NOT NULL GROUP BY label
), sides AS (
    SELECT 'train' AS split, label, ceil(4 * n / 5)::BIGINT AS n_rows FROM classes
    UNION ALL SELECT 'test', label, n // 5 FROM classes
)
SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY split), 0) AS row_share FROM sides
