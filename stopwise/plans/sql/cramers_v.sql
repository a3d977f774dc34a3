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
), observed AS (
    SELECT feature, level, label, count(*) AS n FROM answers
    WHERE NOT is_number AND level IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT feature, level, label, of_level * of_class / total AS e
    FROM (SELECT feature, level, sum(n) AS of_level FROM observed GROUP BY ALL)
    JOIN (SELECT feature, label, sum(n) AS of_class FROM observed GROUP BY ALL) USING (feature)
    JOIN (SELECT feature, sum(n) AS total FROM observed GROUP BY ALL) USING (feature)
), crosstabs AS (
    SELECT feature, coalesce(sum(n), 0)::BIGINT AS total, count(DISTINCT level) AS r,
        count(DISTINCT label) AS c,
        IF(r >= 2 AND c >= 2, fsum((coalesce(n, 0) - e) ^ 2 / e), NULL) AS chi_square
    FROM (SELECT DISTINCT feature FROM answers WHERE NOT is_number)
    LEFT JOIN expected USING (feature) LEFT JOIN observed USING (feature, level, label)
    GROUP BY feature
), cramer AS (
    SELECT feature, total AS n_rows, r AS n_levels, c AS n_classes, chi_square,
        IF(chi_square IS NULL OR r = total OR c = total, NULL, sqrt(
            greatest(0, chi_square / total - (r - 1) * (c - 1) / (total - 1))
            / least(r - 1 - (r - 1) ^ 2 / (total - 1), c - 1 - (c - 1) ^ 2 / (total - 1))
        )) AS cramers_v
    FROM crosstabs
)
SELECT * FROM cramer WHERE feature <> 'stop_mainmode'
