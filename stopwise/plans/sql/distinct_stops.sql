SELECT stopid, persid, stop_mainmode, stop_travtime, n_copies
FROM (SELECT * EXCLUDE (row_idx), count(*) AS n_copies FROM survey_stops GROUP BY ALL)
