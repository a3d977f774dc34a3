WITH walk AS (
    SELECT median(stop_vehwalktime) AS minutes FROM survey_stops
    WHERE stop_vehwalktime > 0 AND isfinite(stop_vehwalktime)
)
SELECT stopid, row_idx,
    coalesce(IF(isnan(stop_vehnum), NULL, stop_vehnum::DOUBLE), 0) AS stop_vehnum,
    coalesce(IF(isnan(stop_vehoccup), NULL, stop_vehoccup::DOUBLE), 0) AS stop_vehoccup,
    coalesce(IF(isnan(stop_vehwalktime), NULL, stop_vehwalktime::DOUBLE), (SELECT minutes FROM walk), 0) AS stop_vehwalktime,
    coalesce(stop_vehonorangeform, 'No Vehicle') AS stop_vehonorangeform,
    coalesce(stop_vehparked, 'No Vehicle') AS stop_vehparked,
    coalesce(IF(isnan(veh_vehno), NULL, veh_vehno::DOUBLE), 0) AS veh_vehno,
    coalesce(veh_vehtype, 'No Vehicle') AS veh_vehtype,
    coalesce(veh_make, 'No Vehicle') AS veh_make,
    coalesce(veh_vehyear, 'No Vehicle') AS veh_vehyear,
    coalesce(IF(isnan(veh_vehage), NULL, veh_vehage::DOUBLE), 0) AS veh_vehage,
    coalesce(veh_engine, 'No Vehicle') AS veh_engine,
    coalesce(veh_seats, 'No Vehicle') AS veh_seats,
    coalesce(IF(isnan(veh_cylinders), NULL, veh_cylinders::DOUBLE), 0) AS veh_cylinders,
    coalesce(veh_gearbox, 'No Vehicle') AS veh_gearbox,
    coalesce(veh_petrol, 'No Vehicle') AS veh_petrol,
    coalesce(veh_diesel, 'No Vehicle') AS veh_diesel,
    coalesce(veh_gas, 'No Vehicle') AS veh_gas,
    coalesce(veh_electric, 'No Vehicle') AS veh_electric,
    coalesce(veh_hybrid, 'No Vehicle') AS veh_hybrid,
    coalesce(veh_owner, 'No Vehicle') AS veh_owner,
    coalesce(veh_runningcost, 'No Vehicle') AS veh_runningcost,
    coalesce(IF(isnan(veh_annualkm), NULL, veh_annualkm::DOUBLE), 0) AS veh_annualkm,
    coalesce(IF(isnan(veh_hhwgt14), NULL, veh_hhwgt14::DOUBLE), 0) AS veh_hhwgt14,
    coalesce(isnan(s.stop_vehnum), true)::INT AS stop_vehnum_imputed,
    coalesce(isnan(s.stop_vehoccup), true)::INT AS stop_vehoccup_imputed,
    coalesce(isnan(s.stop_vehwalktime), true)::INT AS stop_vehwalktime_imputed,
    coalesce(isnan(s.veh_vehno), true)::INT AS veh_vehno_imputed,
    coalesce(isnan(s.veh_vehage), true)::INT AS veh_vehage_imputed,
    coalesce(isnan(s.veh_cylinders), true)::INT AS veh_cylinders_imputed,
    coalesce(isnan(s.veh_annualkm), true)::INT AS veh_annualkm_imputed,
    coalesce(isnan(s.veh_hhwgt14), true)::INT AS veh_hhwgt14_imputed
FROM survey_stops s
