WITH cells AS (
    SELECT * EXCLUDE (cell), cell.kind <> 'VARCHAR' AS is_number, cell.text,
        IF(is_number AND isfinite(TRY_CAST(cell.text AS DOUBLE)), TRY_CAST(cell.text AS DOUBLE), NULL) AS x
    FROM (
        UNPIVOT (
            SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
            FROM survey_stops
        ) ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
)
SELECT column_name, count(x) AS n_values, count(*) - count(x) AS n_missing,
    100 * n_missing / count(*) AS missing_pct, count(DISTINCT x) AS n_distinct,
    count(*) FILTER (x = 0) AS n_zero, 100 * n_zero / count(*) AS zero_pct,
    avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    median(x) AS median, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM cells WHERE is_number GROUP BY column_name
