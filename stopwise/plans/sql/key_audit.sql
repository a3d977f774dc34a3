WITH keys AS (SELECT count(*) AS n FROM survey_stops GROUP BY stopid)
SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_keys, n_rows = n_keys AS key_is_unique,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS n_rows_sharing_key,
    n_rows - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_idx) FROM survey_stops))
        AS n_exact_repeats,
    n_rows - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_idx, stopid) FROM survey_stops))
        AS n_repeats_ignoring_key
FROM keys
