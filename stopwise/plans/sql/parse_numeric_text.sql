WITH chosen AS (
    SELECT stopid, row_idx,
        veh_vehyear, veh_engine, veh_seats, trip_stated_dist
    FROM survey_stops
)
SELECT stopid, row_idx,
    TRY_CAST(regexp_extract(replace(COLUMNS(* EXCLUDE (stopid, row_idx)), ',', ''), '-?\d*\.?\d+') AS DOUBLE)
FROM chosen
