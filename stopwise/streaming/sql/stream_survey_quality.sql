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
SELECT column_name, count(*) AS n_rows,
    count(*) FILTER (IF(is_number, x IS NULL, coalesce(text, '') IN ('', 'NA'))) AS n_missing,
    100 * n_missing / n_rows AS missing_pct, IF(is_number, count(*) FILTER (x = 0), NULL) AS n_zero,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean
FROM cells GROUP BY column_name, is_number
