-- Stored water records of changed sensor station-days with new measures.
WITH 
sites AS (
    SELECT station_id FROM sensor_stations
    WHERE lat IS NOT NULL AND NOT isnan(lat) AND long IS NOT NULL AND NOT isnan(long)
),
swide AS (
    SELECT station_number, station_name, "Date" AS datetime,
           max(CASE WHEN Parameter = 'Water Level' AND NOT isnan(Value) THEN Value END) AS water_level,
           max(CASE WHEN Parameter = 'Water Temperature' AND NOT isnan(Value) THEN Value END) AS water_temperature,
           max(CASE WHEN Parameter = 'Sensor Depth' AND NOT isnan(Value) THEN Value END) AS sensor_depth,
           max(CASE WHEN Parameter = 'Pressure' AND NOT isnan(Value) THEN Value END) AS pressure
    FROM sensor_daily WHERE Parameter IS NOT NULL AND Parameter <> 'Air Temperature'
    GROUP BY 1, 2, 3
),
sknown AS (
    SELECT * FROM swide WHERE station_number IN (SELECT station_id FROM sites WHERE station_id IS NOT NULL)
),
one AS (
    SELECT *, row_number() OVER (PARTITION BY station_number, datetime ORDER BY water_level ASC NULLS LAST, sensor_depth ASC NULLS LAST, pressure ASC NULLS LAST, water_temperature ASC NULLS LAST, station_name ASC NULLS LAST) AS rn
    FROM sknown
),
inc AS (
    SELECT station_number, datetime,
           round_even(water_level * 100000.0, 0) / 100000.0 AS water_level,
           round_even(sensor_depth * 100000.0, 0) / 100000.0 AS sensor_depth,
           round_even(pressure * 100000.0, 0) / 100000.0 AS pressure,
           round_even(water_temperature * 100000.0, 0) / 100000.0 AS water_temperature,
           station_name
    FROM one WHERE rn = 1
),
stored AS (
    SELECT station.station_id AS sid, try_cast(substr(datetime, 1, 10) AS DATE) AS day, id,
           round_even(CASE WHEN isnan(water_level_staff_gauge_calibrated) THEN NULL ELSE water_level_staff_gauge_calibrated END * 100000.0, 0) / 100000.0 AS s0,
           round_even(CASE WHEN isnan(water_level_compensated_m) THEN NULL ELSE water_level_compensated_m END * 100000.0, 0) / 100000.0 AS s1,
           round_even(CASE WHEN isnan(barometric_pressure_m) THEN NULL ELSE barometric_pressure_m END * 100000.0, 0) / 100000.0 AS s2,
           round_even(CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END * 100000.0, 0) / 100000.0 AS s3
    FROM water_records
),
labelled AS (
    SELECT i.station_number, i.datetime, i.water_level, i.sensor_depth, i.pressure, i.water_temperature, count(s.id) AS n,
           coalesce(bool_or(s.id IS NOT NULL AND i.water_level IS NOT DISTINCT FROM s.s0
                            AND i.sensor_depth IS NOT DISTINCT FROM s.s1
                            AND i.pressure IS NOT DISTINCT FROM s.s2
                            AND i.water_temperature IS NOT DISTINCT FROM s.s3), false) AS eq,
           min(s.id) AS min_id
    FROM inc i LEFT JOIN stored s ON s.sid = i.station_number AND s.day = i.datetime
    GROUP BY i.station_number, i.datetime, i.water_level, i.sensor_depth, i.pressure, i.water_temperature
),
result AS (
    SELECT station_number, datetime, water_level, sensor_depth, pressure, water_temperature,
           CASE WHEN n = 0 THEN 'insert' WHEN eq THEN 'unchanged' ELSE 'update' END AS action,
           CASE WHEN n > 0 AND NOT eq THEN min_id END AS id
    FROM labelled
)
SELECT r.id, r.datetime, r.station, r.water_flow_calibrated_mps, u.water_level AS water_level_staff_gauge_calibrated, u.sensor_depth AS water_level_compensated_m, u.pressure AS barometric_pressure_m, u.water_temperature AS temperature_c, r.owner, r.comments, r.published
FROM water_records r JOIN result u ON u.id = r.id AND u.action = 'update'
