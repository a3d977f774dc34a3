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
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text)::INT
    AS rank_no, text AS value, count(*) AS n_rows
FROM cells WHERE NOT is_number AND text NOT IN ('', 'NA') GROUP BY column_name, text
QUALIFY rank_no <= 10
