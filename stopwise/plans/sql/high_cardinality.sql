WITH cells AS (
    SELECT * EXCLUDE (cell), cell.kind <> 'VARCHAR' AS is_number, cell.text,
        IF(is_number AND isfinite(TRY_CAST(cell.text AS DOUBLE)), TRY_CAST(cell.text AS DOUBLE), NULL) AS x
    FROM (
        UNPIVOT (
            SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
            FROM survey_stops
        ) ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
), wide AS (
    SELECT column_name, count(*) AS n_rows,
        count(DISTINCT text) FILTER (text NOT IN ('', 'NA')) AS n_distinct,
        100 * n_distinct / n_rows AS distinct_pct
    FROM cells WHERE NOT is_number GROUP BY column_name
    HAVING n_distinct > 100 OR round(distinct_pct, 2) > 50
)
SELECT * FROM wide
