WITH chosen AS (
    SELECT stopid, row_idx,
        stop_stopno, stop_starthr, stop_arrhr, stop_dephr, stop_climb, stop_orig_sa1_2016,
        stop_dest_sa1_2016, stop_vehnum, stop_vehoccup, stop_stopbaseweight, stop_stopwgt14,
        trip_tripno, trip_tripstages, trip_startstop, trip_endstop, trip_starthr, trip_arrhr,
        trip_dephr, trip_orig_sa1_2016, trip_dest_sa1_2016, trip_tripbaseweight, trip_tripwgt14,
        pers_persno, pers_age, pers_workhours, pers_numtrips, pers_numstops, pers_mrtint,
        pers_perswgt14, hh_hhsize, hh_adults, hh_children, hh_workers, hh_licences, hh_totalvehs,
        hh_cars, hh_vans, hh_trucks, hh_mbikes, hh_othervehs, hh_adultsbikes, hh_kidsbikes,
        hh_totalbikes, hh_yearslived, hh_home_sa1_2016, hh_surveyyear, hh_hhwgt14, veh_vehno,
        veh_vehage, veh_cylinders, veh_annualkm, veh_hhwgt14
    FROM survey_stops
), quartiles AS (
    SELECT stopid, row_idx, {
        'x': IF(isnan(COLUMNS(* EXCLUDE (stopid, row_idx))), NULL,
            COLUMNS(* EXCLUDE (stopid, row_idx))::DOUBLE),
        'q': quantile_cont(IF(isfinite(COLUMNS(* EXCLUDE (stopid, row_idx))::DOUBLE),
            COLUMNS(* EXCLUDE (stopid, row_idx))::DOUBLE, NULL), [0.25, 0.75]) OVER ()}
    FROM chosen
)
SELECT stopid, row_idx, list_transform([COLUMNS(* EXCLUDE (stopid, row_idx))], lambda c: CASE
    WHEN c.q[1] = c.q[2] THEN c.x
    WHEN c.x < c.q[1] - 1.5 * (c.q[2] - c.q[1]) THEN c.q[1] - 1.5 * (c.q[2] - c.q[1])
    WHEN c.x > c.q[2] + 1.5 * (c.q[2] - c.q[1]) THEN c.q[2] + 1.5 * (c.q[2] - c.q[1])
    ELSE c.x END)[1]
FROM quartiles
