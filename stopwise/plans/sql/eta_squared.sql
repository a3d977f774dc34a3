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
), answers AS (
    SELECT column_name AS feature, label, is_number, x,
        CASE WHEN is_number THEN (x + 0)::VARCHAR
            WHEN text NOT SIMILAR TO '[\t-\r\x{85}\pZ]*(|Missing|missing|N/A|NA|n/a)[\t-\r\x{85}\pZ]*' THEN text END AS level
    FROM cells
    WHERE label NOT SIMILAR TO '[\t-\r\x{85}\pZ]*(|Missing|missing|N/A|NA|n/a)[\t-\r\x{85}\pZ]*'
), deviations AS (
    SELECT feature, label, x, avg(x) OVER (PARTITION BY feature) AS overall,
        avg(x) OVER (PARTITION BY feature, label) AS of_class
    FROM answers WHERE is_number
), eta AS (
    SELECT feature, count(x) AS n_rows, count(DISTINCT label) FILTER (x IS NOT NULL) AS n_classes,
        IF(n_rows >= 3 AND min(x) < max(x) AND count(DISTINCT label) >= 2,
            sum((of_class - overall) ^ 2) FILTER (x IS NOT NULL) / sum((x - overall) ^ 2), NULL) AS eta_sq
    FROM deviations GROUP BY feature
)
SELECT * FROM eta WHERE feature <> 'row_idx'
