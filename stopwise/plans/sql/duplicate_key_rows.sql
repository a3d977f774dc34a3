WITH versions AS (
    SELECT * EXCLUDE (row_idx), count(*) AS n FROM survey_stops GROUP BY ALL
), repeated AS (
    SELECT stopid, sum(n)::BIGINT AS n_copies, count(*) AS n_versions
    FROM versions GROUP BY stopid HAVING n_copies > 1
)
SELECT stopid, row_idx, persid, stop_mainmode, stop_travtime, n_copies, n_versions
FROM survey_stops JOIN repeated USING (stopid)
