WITH cells AS (
    SELECT * EXCLUDE (cell), cell.kind <> 'VARCHAR' AS is_number, cell.text,
        IF(is_number AND isfinite(TRY_CAST(cell.text AS DOUBLE)), TRY_CAST(cell.text AS DOUBLE), NULL) AS x
    FROM (
        UNPIVOT (
            SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
            FROM survey_stops
        ) ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
), counts AS (
    SELECT column_name, IF(text IN ('', 'NA'), NULL, text) AS level, count(*) AS n
    FROM cells WHERE NOT is_number GROUP BY ALL
), ranked AS (
    SELECT *, IF(level IS NULL, NULL,
        row_number() OVER (PARTITION BY column_name ORDER BY level IS NULL, n DESC, level)) AS rank_no
    FROM counts
)
SELECT column_name, sum(IF(level IS NULL, 0, n))::BIGINT AS n_values,
    sum(IF(level IS NULL, n, 0))::BIGINT AS n_missing, 100 * n_missing / sum(n) AS missing_pct,
    count(level) AS n_distinct,
    max(level) FILTER (rank_no = 1) AS top1_value, max(n) FILTER (rank_no = 1) AS top1_count,
    100 * top1_count / sum(n) AS top1_pct,
    max(level) FILTER (rank_no = 2) AS top2_value, max(n) FILTER (rank_no = 2) AS top2_count,
    100 * top2_count / sum(n) AS top2_pct,
    max(level) FILTER (rank_no = 3) AS top3_value, max(n) FILTER (rank_no = 3) AS top3_count,
    100 * top3_count / sum(n) AS top3_pct
FROM ranked GROUP BY column_name
