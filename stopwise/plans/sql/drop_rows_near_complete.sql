WITH cells AS (
    SELECT * EXCLUDE (cell), cell.kind <> 'VARCHAR' AS is_number, cell.text,
        IF(is_number AND isfinite(TRY_CAST(cell.text AS DOUBLE)), TRY_CAST(cell.text AS DOUBLE), NULL) AS x
    FROM (
        UNPIVOT (
            SELECT row_number() OVER () AS row_no,
                {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
            FROM survey_stops
        ) ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE cell
    )
), gaps AS (
    SELECT row_no FROM cells WHERE text IS NULL OR (is_number AND text LIKE '%nan')
    QUALIFY 1000 * count(*) OVER (PARTITION BY column_name) <= (SELECT count(*) FROM survey_stops)
)
SELECT max(text) FILTER (column_name = 'stopid') AS stopid,
    (max(text) FILTER (column_name = 'row_idx'))::BIGINT AS row_idx,
    max(text) FILTER (column_name = 'stop_mainmode') AS stop_mainmode
FROM cells ANTI JOIN gaps USING (row_no) GROUP BY row_no
