WITH cells AS (
    SELECT * EXCLUDE (cell), cell.kind <> 'VARCHAR' AS is_number, cell.text,
        IF(is_number AND isfinite(TRY_CAST(cell.text AS DOUBLE)), TRY_CAST(cell.text AS DOUBLE), NULL) AS x
    FROM (
        UNPIVOT (
            SELECT stop_mainmode AS label,
                {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
            FROM survey_stops
        ) ON COLUMNS(* EXCLUDE (label)) INTO NAME column_name VALUE cell
    )
), flags AS (
    SELECT column_name,
        coalesce(label, '') SIMILAR TO '[\t-\r\x{85}\pZ]*(|Missing|missing|N/A|NA|n/a)[\t-\r\x{85}\pZ]*' AS removed,
        IF(is_number, x IS NULL,
            coalesce(text, '') SIMILAR TO '[\t-\r\x{85}\pZ]*(|Missing|missing|N/A|NA|n/a)[\t-\r\x{85}\pZ]*') AS missing
    FROM cells
)
SELECT column_name, count(*) FILTER (removed) AS n_removed, count(*) FILTER (NOT removed) AS n_rows,
    count(*) FILTER (missing AND NOT removed) AS n_missing,
    n_missing / nullif(n_rows, 0) AS missing_rate, coalesce(missing_rate >= 0.5, false) AS sparse,
    row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS rank_no
FROM flags GROUP BY column_name
