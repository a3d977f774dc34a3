WITH cells AS (
    SELECT * EXCLUDE (cell), cell.kind <> 'VARCHAR' AS is_number, cell.text,
        IF(is_number AND isfinite(TRY_CAST(cell.text AS DOUBLE)), TRY_CAST(cell.text AS DOUBLE), NULL) AS x
    FROM (
        UNPIVOT (
            SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
            FROM survey_stops
        ) ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
), zeros AS (
    SELECT column_name, count(x) AS n_values, count(*) FILTER (x = 0) AS n_zero,
        100 * n_zero / n_values AS zero_pct
    FROM cells WHERE x IS NOT NULL GROUP BY column_name HAVING round(zero_pct, 2) >= 90
)
SELECT * FROM zeros
