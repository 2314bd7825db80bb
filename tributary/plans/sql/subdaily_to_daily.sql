-- Stored surface-water records summarised per station, owner and day.
SELECT station.station_id AS station_id, owner, try_cast(substr(datetime, 1, 10) AS DATE) AS day,
       count(*) AS records,
       avg(CASE WHEN isnan(water_flow_calibrated_mps) THEN NULL ELSE water_flow_calibrated_mps END) AS mean_flow,
       min(CASE WHEN isnan(water_flow_calibrated_mps) THEN NULL ELSE water_flow_calibrated_mps END) AS min_flow,
       max(CASE WHEN isnan(water_flow_calibrated_mps) THEN NULL ELSE water_flow_calibrated_mps END) AS max_flow,
       avg(water_level_staff_gauge_calibrated) AS mean_level
FROM water_records GROUP BY 1, 2, 3
