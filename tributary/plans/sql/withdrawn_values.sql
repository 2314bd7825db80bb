-- Stored values that the sources no longer report.
WITH reported AS (
    SELECT DISTINCT station_id, day, measure FROM (
    SELECT STATION_NUMBER AS station_id, Date AS day, 'flow' AS measure, Value AS value FROM hydro_flow
    UNION ALL SELECT STATION_NUMBER, Date, 'level', Value FROM hydro_level
    UNION ALL SELECT station_number, Date, lower(replace(Parameter, ' ', '_')), Value FROM sensor_daily
    WHERE Parameter IN ('Water Level', 'Sensor Depth', 'Pressure', 'Water Temperature')
    UNION ALL SELECT ec_station_id, datetime, 'max_temp', max_temp FROM climate_daily
    UNION ALL SELECT ec_station_id, datetime, 'min_temp', min_temp FROM climate_daily
    UNION ALL SELECT ec_station_id, datetime, 'mean_temp', mean_temp FROM climate_daily
    UNION ALL SELECT ec_station_id, datetime, 'heat_deg_days', heat_deg_days FROM climate_daily
    UNION ALL SELECT ec_station_id, datetime, 'cool_deg_days', cool_deg_days FROM climate_daily
    UNION ALL SELECT ec_station_id, datetime, 'total_rain', total_rain FROM climate_daily
    UNION ALL SELECT ec_station_id, datetime, 'total_snow', total_snow FROM climate_daily
    UNION ALL SELECT ec_station_id, datetime, 'total_precip', total_precip FROM climate_daily
    UNION ALL SELECT ec_station_id, datetime, 'snow_on_grnd', snow_on_grnd FROM climate_daily
    UNION ALL SELECT ec_station_id, datetime, 'dir_of_max_gust', dir_of_max_gust FROM climate_daily
    UNION ALL SELECT ec_station_id, datetime, 'spd_of_max_gust', spd_of_max_gust FROM climate_daily
    ) WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT owner, id, 'water_flow_calibrated_mps' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, water_flow_calibrated_mps AS value
FROM water_records r
WHERE owner = 7 AND station.station_id IS NOT NULL AND water_flow_calibrated_mps IS NOT NULL AND NOT isnan(water_flow_calibrated_mps)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'flow')
UNION ALL
SELECT owner, id, 'water_level_staff_gauge_calibrated' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, water_level_staff_gauge_calibrated AS value
FROM water_records r
WHERE owner = 7 AND station.station_id IS NOT NULL AND water_level_staff_gauge_calibrated IS NOT NULL AND NOT isnan(water_level_staff_gauge_calibrated)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'level')
UNION ALL
SELECT owner, id, 'water_level_staff_gauge_calibrated' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, water_level_staff_gauge_calibrated AS value
FROM water_records r
WHERE owner = 9 AND station.station_id IS NOT NULL AND water_level_staff_gauge_calibrated IS NOT NULL AND NOT isnan(water_level_staff_gauge_calibrated)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'water_level')
UNION ALL
SELECT owner, id, 'water_level_compensated_m' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, water_level_compensated_m AS value
FROM water_records r
WHERE owner = 9 AND station.station_id IS NOT NULL AND water_level_compensated_m IS NOT NULL AND NOT isnan(water_level_compensated_m)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'sensor_depth')
UNION ALL
SELECT owner, id, 'barometric_pressure_m' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, barometric_pressure_m AS value
FROM water_records r
WHERE owner = 9 AND station.station_id IS NOT NULL AND barometric_pressure_m IS NOT NULL AND NOT isnan(barometric_pressure_m)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'pressure')
UNION ALL
SELECT owner, id, 'temperature_c' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, temperature_c AS value
FROM water_records r
WHERE owner = 9 AND station.station_id IS NOT NULL AND temperature_c IS NOT NULL AND NOT isnan(temperature_c)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'water_temperature')
UNION ALL
SELECT owner, id, 'max_temperature_c' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, max_temperature_c AS value
FROM climate_records r
WHERE owner = 8 AND station.station_id IS NOT NULL AND max_temperature_c IS NOT NULL AND NOT isnan(max_temperature_c)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'max_temp')
UNION ALL
SELECT owner, id, 'min_temperature_c' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, min_temperature_c AS value
FROM climate_records r
WHERE owner = 8 AND station.station_id IS NOT NULL AND min_temperature_c IS NOT NULL AND NOT isnan(min_temperature_c)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'min_temp')
UNION ALL
SELECT owner, id, 'mean_temperature_c' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, mean_temperature_c AS value
FROM climate_records r
WHERE owner = 8 AND station.station_id IS NOT NULL AND mean_temperature_c IS NOT NULL AND NOT isnan(mean_temperature_c)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'mean_temp')
UNION ALL
SELECT owner, id, 'heat_degree_days_c' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, heat_degree_days_c AS value
FROM climate_records r
WHERE owner = 8 AND station.station_id IS NOT NULL AND heat_degree_days_c IS NOT NULL AND NOT isnan(heat_degree_days_c)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'heat_deg_days')
UNION ALL
SELECT owner, id, 'cool_degree_days_c' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, cool_degree_days_c AS value
FROM climate_records r
WHERE owner = 8 AND station.station_id IS NOT NULL AND cool_degree_days_c IS NOT NULL AND NOT isnan(cool_degree_days_c)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'cool_deg_days')
UNION ALL
SELECT owner, id, 'total_rain_mm' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, total_rain_mm AS value
FROM climate_records r
WHERE owner = 8 AND station.station_id IS NOT NULL AND total_rain_mm IS NOT NULL AND NOT isnan(total_rain_mm)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'total_rain')
UNION ALL
SELECT owner, id, 'total_snow_cm' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, total_snow_cm AS value
FROM climate_records r
WHERE owner = 8 AND station.station_id IS NOT NULL AND total_snow_cm IS NOT NULL AND NOT isnan(total_snow_cm)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'total_snow')
UNION ALL
SELECT owner, id, 'total_precipitation_mm' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, total_precipitation_mm AS value
FROM climate_records r
WHERE owner = 8 AND station.station_id IS NOT NULL AND total_precipitation_mm IS NOT NULL AND NOT isnan(total_precipitation_mm)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'total_precip')
UNION ALL
SELECT owner, id, 'snow_on_ground_cm' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, snow_on_ground_cm AS value
FROM climate_records r
WHERE owner = 8 AND station.station_id IS NOT NULL AND snow_on_ground_cm IS NOT NULL AND NOT isnan(snow_on_ground_cm)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'snow_on_grnd')
UNION ALL
SELECT owner, id, 'direction_max_gust_tens_degree' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, direction_max_gust_tens_degree AS value
FROM climate_records r
WHERE owner = 8 AND station.station_id IS NOT NULL AND direction_max_gust_tens_degree IS NOT NULL AND NOT isnan(direction_max_gust_tens_degree)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'dir_of_max_gust')
UNION ALL
SELECT owner, id, 'speed_max_gust_kmh' AS measure, station.station_id AS station_id,
       CAST(datetime[:10] AS DATE) AS day, speed_max_gust_kmh AS value
FROM climate_records r
WHERE owner = 8 AND station.station_id IS NOT NULL AND speed_max_gust_kmh IS NOT NULL AND NOT isnan(speed_max_gust_kmh)
  AND NOT EXISTS (SELECT 1 FROM reported s WHERE s.station_id = r.station.station_id
                  AND s.day = CAST(r.datetime[:10] AS DATE) AND s.measure = 'spd_of_max_gust')
