-- Stored water records of the padded whole-history window as flat rows.
WITH b AS (
    SELECT min(d) AS s, max(d) AS e
    FROM (SELECT "Date" AS d FROM hydro_flow UNION ALL SELECT "Date" FROM hydro_level)
)
SELECT id, station.station_id AS station_id, station.location_name AS location_name,
       try_cast(substr(datetime, 1, 10) AS DATE) AS day,
       water_flow_calibrated_mps, water_level_staff_gauge_calibrated, water_level_compensated_m,
       barometric_pressure_m, temperature_c, owner, comments, published
FROM water_records, b
WHERE try_cast(substr(datetime, 1, 10) AS DATE) BETWEEN CAST(s - 1 AS DATE) AND CAST(e + 1 AS DATE)
