WITH stops AS (
    SELECT *, CASE WHEN isfinite(trip_network_dist) THEN trip_network_dist END AS distance
    FROM model_stops
    WHERE stop_mainmode IS NOT NULL
), described AS (
    SELECT stop_mainmode AS label, pers_agegroup, pers_sex, pers_mainact, pers_carlicence, hh_hhinc,
        hh_hhsize::VARCHAR AS hh_hhsize, hh_totalvehs::VARCHAR AS hh_totalvehs, stop_destpurp1,
        CASE
            WHEN NOT coalesce(isfinite(stop_starthr), false) THEN 'Unknown'
            WHEN stop_starthr < 6 OR stop_starthr >= 19 THEN 'Off_Peak'
            WHEN stop_starthr < 9 THEN 'Morning_Peak'
            WHEN stop_starthr < 16 THEN 'Midday'
            ELSE 'Evening_Peak'
        END AS time_period,
        (1 + (quantile_cont(distance, 0.25) OVER () < distance)::INT
            + (quantile_cont(distance, 0.5) OVER () < distance)::INT
            + (quantile_cont(distance, 0.75) OVER () < distance)::INT)::VARCHAR AS distance_quarter
    FROM stops
), counts AS (
    SELECT factor, coalesce(answer, 'Missing') AS level, label, count(*) AS n
    FROM described UNPIVOT INCLUDE NULLS (answer FOR factor IN (COLUMNS(* EXCLUDE (label))))
    GROUP BY ALL
), levels AS (
    SELECT factor, level, sum(n)::BIGINT AS n_level FROM counts GROUP BY ALL
), labels AS (
    SELECT factor, label, sum(n) / sum(sum(n)) OVER (PARTITION BY factor) AS overall
    FROM counts
    GROUP BY factor, label
)
SELECT factor, level, label, coalesce(n, 0) AS n_rows, n_level,
    n_rows / n_level AS mode_share, mode_share / overall AS lift
FROM levels JOIN labels USING (factor) LEFT JOIN counts USING (factor, level, label)
