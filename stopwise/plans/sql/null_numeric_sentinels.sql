WITH chosen AS (
    SELECT stopid, row_idx,
        stop_starttime, stop_arrtime, stop_deptime, stop_duration, stop_travtime, stop_network_dist,
        stop_vehwalktime, stop_stopbaseweight, stop_stopwgt14, trip_tripstages, trip_starttime,
        trip_arrtime, trip_deptime, trip_duration, trip_travtime, trip_waittime, trip_tottriptime,
        trip_network_dist, trip_tripbaseweight, trip_tripwgt14, pers_age, pers_perswgt14,
        hh_yearslived, hh_transit_dist, hh_surveyyear, hh_hhwgt14, veh_vehage, veh_hhwgt14
    FROM survey_stops
)
SELECT stopid, row_idx,
    IF(COLUMNS(* EXCLUDE (stopid, row_idx)) < 0
        AND bool_and(COLUMNS(* EXCLUDE (stopid, row_idx)) >= 0
            OR COLUMNS(* EXCLUDE (stopid, row_idx)) IN (-1, -99, -999)) OVER (),
        NULL, COLUMNS(* EXCLUDE (stopid, row_idx)))
FROM chosen
