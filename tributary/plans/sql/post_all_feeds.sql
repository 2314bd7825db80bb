-- Action counts of the station and observation syncs of all feeds, for the 32 days ending at the latest reading.
SELECT 'sensor' AS feed, 'stations' AS stage, action, count(*) AS rows
FROM (
WITH as_of_year AS (
    SELECT CAST(year(max(d)) - 1 AS DOUBLE) AS cutoff FROM (
        SELECT "Date" AS d FROM hydro_flow UNION ALL SELECT "Date" FROM hydro_level
        UNION ALL SELECT "Date" FROM sensor_daily UNION ALL SELECT datetime FROM climate_daily) x
),
cat AS (
    SELECT station_id, station_name AS location_name, long AS longitude, lat AS latitude,
           CASE WHEN year(end_date) >= (SELECT cutoff FROM as_of_year) THEN 'ACTIVE' ELSE 'DISCONTINUED' END AS monitoring_status
    FROM sensor_stations
    WHERE lat IS NOT NULL AND NOT isnan(lat) AND long IS NOT NULL AND NOT isnan(long)
),
one AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY location_name ASC NULLS LAST,
           longitude ASC NULLS LAST, latitude ASC NULLS LAST, monitoring_status ASC NULLS LAST) AS rn
    FROM cat
),
c AS (
    SELECT station_id, location_name, round_even(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END * 100000.0, 0) / 100000.0 AS longitude,
           round_even(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END * 100000.0, 0) / 100000.0 AS latitude, monitoring_status
    FROM one WHERE rn = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY id) AS rn
    FROM target_stations WHERE monitoring_type = 'SURFACE_WATER'
),
s AS (SELECT * FROM ranked WHERE rn = 1),
changes AS (
    SELECT c.station_id,
           CASE WHEN s.id IS NULL THEN 'create'
                WHEN c.monitoring_status IS NOT DISTINCT FROM s.monitoring_status
                 AND c.longitude IS NOT DISTINCT FROM round_even(CASE WHEN isnan(s.longitude) THEN NULL ELSE s.longitude END * 100000.0, 0) / 100000.0
                 AND c.latitude IS NOT DISTINCT FROM round_even(CASE WHEN isnan(s.latitude) THEN NULL ELSE s.latitude END * 100000.0, 0) / 100000.0 THEN 'unchanged'
                ELSE 'update' END AS action,
           s.id, c.monitoring_status, c.longitude, c.latitude,
           CASE WHEN s.id IS NULL THEN c.location_name ELSE s.location_name END AS location_name,
           CAST(CASE WHEN s.id IS NULL THEN 9 ELSE s.owner END AS BIGINT) AS owner
    FROM c LEFT JOIN s ON s.station_id = c.station_id
)
SELECT * FROM changes
) GROUP BY action
UNION ALL
SELECT 'sensor' AS feed, 'observations' AS stage, action, count(*) AS rows
FROM (
WITH wb AS (
    SELECT CAST(max(d) - 31 AS DATE) AS ws, max(d) AS we FROM (
        SELECT "Date" AS d FROM hydro_flow UNION ALL SELECT "Date" FROM hydro_level
        UNION ALL SELECT "Date" FROM sensor_daily UNION ALL SELECT datetime FROM climate_daily) x
),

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
    WHERE datetime BETWEEN (SELECT ws FROM wb) AND (SELECT we FROM wb)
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
SELECT * FROM result
) GROUP BY action
UNION ALL
SELECT 'climate' AS feed, 'stations' AS stage, action, count(*) AS rows
FROM (
WITH as_of_year AS (
    SELECT CAST(year(max(d)) - 1 AS DOUBLE) AS cutoff FROM (
        SELECT "Date" AS d FROM hydro_flow UNION ALL SELECT "Date" FROM hydro_level
        UNION ALL SELECT "Date" FROM sensor_daily UNION ALL SELECT datetime FROM climate_daily) x
),
cat AS (
    SELECT CAST(CAST(station_id AS BIGINT) AS VARCHAR) AS station_id, name AS location_name,
           longitude_decimal AS longitude, latitude_decimal AS latitude,
           CASE WHEN greatest(CASE WHEN CAST(dly_last_year AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE dly_last_year END, CASE WHEN CAST(hly_last_year AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE hly_last_year END) >= (SELECT cutoff FROM as_of_year)
                THEN 'ACTIVE' ELSE 'DISCONTINUED' END AS monitoring_status
    FROM climate_stations WHERE station_id IS NOT NULL
),
one AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY location_name ASC NULLS LAST,
           longitude ASC NULLS LAST, latitude ASC NULLS LAST, monitoring_status ASC NULLS LAST) AS rn
    FROM cat
),
c AS (
    SELECT station_id, location_name, round_even(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END * 100000.0, 0) / 100000.0 AS longitude,
           round_even(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END * 100000.0, 0) / 100000.0 AS latitude, monitoring_status
    FROM one WHERE rn = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY id) AS rn
    FROM target_stations WHERE monitoring_type = 'CLIMATE'
),
s AS (SELECT * FROM ranked WHERE rn = 1),
changes AS (
    SELECT c.station_id,
           CASE WHEN s.id IS NULL THEN 'create'
                WHEN c.monitoring_status IS NOT DISTINCT FROM s.monitoring_status
                 AND c.longitude IS NOT DISTINCT FROM round_even(CASE WHEN isnan(s.longitude) THEN NULL ELSE s.longitude END * 100000.0, 0) / 100000.0
                 AND c.latitude IS NOT DISTINCT FROM round_even(CASE WHEN isnan(s.latitude) THEN NULL ELSE s.latitude END * 100000.0, 0) / 100000.0 THEN 'unchanged'
                ELSE 'update' END AS action,
           s.id, c.monitoring_status, c.longitude, c.latitude,
           CASE WHEN s.id IS NULL THEN c.location_name ELSE s.location_name END AS location_name,
           CAST(CASE WHEN s.id IS NULL THEN 8 ELSE s.owner END AS BIGINT) AS owner
    FROM c LEFT JOIN s ON s.station_id = c.station_id
)
SELECT * FROM changes
) GROUP BY action
UNION ALL
SELECT 'climate' AS feed, 'observations' AS stage, action, count(*) AS rows
FROM (
WITH wb AS (
    SELECT CAST(max(d) - 31 AS DATE) AS ws, max(d) AS we FROM (
        SELECT "Date" AS d FROM hydro_flow UNION ALL SELECT "Date" FROM hydro_level
        UNION ALL SELECT "Date" FROM sensor_daily UNION ALL SELECT datetime FROM climate_daily) x
),

cids AS (
    SELECT CAST(CAST(station_id AS BIGINT) AS VARCHAR) AS sid FROM climate_stations
    WHERE station_id IS NOT NULL AND NOT isnan(station_id)
),
cknown AS (
    SELECT ec_station_id, station_name, datetime,
           CASE WHEN isnan(max_temp) THEN NULL ELSE max_temp END AS max_temp, CASE WHEN max_temp_flag IN ('', 'nan', 'None') THEN NULL ELSE max_temp_flag END AS max_temp_flag,
           CASE WHEN isnan(min_temp) THEN NULL ELSE min_temp END AS min_temp, CASE WHEN min_temp_flag IN ('', 'nan', 'None') THEN NULL ELSE min_temp_flag END AS min_temp_flag,
           CASE WHEN isnan(mean_temp) THEN NULL ELSE mean_temp END AS mean_temp, CASE WHEN mean_temp_flag IN ('', 'nan', 'None') THEN NULL ELSE mean_temp_flag END AS mean_temp_flag,
           CASE WHEN isnan(heat_deg_days) THEN NULL ELSE heat_deg_days END AS heat_deg_days, CASE WHEN heat_deg_days_flag IN ('', 'nan', 'None') THEN NULL ELSE heat_deg_days_flag END AS heat_deg_days_flag,
           CASE WHEN isnan(cool_deg_days) THEN NULL ELSE cool_deg_days END AS cool_deg_days, CASE WHEN cool_deg_days_flag IN ('', 'nan', 'None') THEN NULL ELSE cool_deg_days_flag END AS cool_deg_days_flag,
           CASE WHEN isnan(total_rain) THEN NULL ELSE total_rain END AS total_rain, CASE WHEN total_rain_flag IN ('', 'nan', 'None') THEN NULL ELSE total_rain_flag END AS total_rain_flag,
           CASE WHEN isnan(total_snow) THEN NULL ELSE total_snow END AS total_snow, CASE WHEN total_snow_flag IN ('', 'nan', 'None') THEN NULL ELSE total_snow_flag END AS total_snow_flag,
           CASE WHEN isnan(total_precip) THEN NULL ELSE total_precip END AS total_precip, CASE WHEN total_precip_flag IN ('', 'nan', 'None') THEN NULL ELSE total_precip_flag END AS total_precip_flag,
           CASE WHEN isnan(snow_on_grnd) THEN NULL ELSE snow_on_grnd END AS snow_on_grnd, CASE WHEN snow_on_grnd_flag IN ('', 'nan', 'None') THEN NULL ELSE snow_on_grnd_flag END AS snow_on_grnd_flag,
           CASE WHEN isnan(dir_of_max_gust) THEN NULL ELSE dir_of_max_gust END AS dir_of_max_gust, CASE WHEN dir_of_max_gust_flag IN ('', 'nan', 'None') THEN NULL ELSE dir_of_max_gust_flag END AS dir_of_max_gust_flag,
           CASE WHEN isnan(spd_of_max_gust) THEN NULL ELSE spd_of_max_gust END AS spd_of_max_gust, CASE WHEN spd_of_max_gust_flag IN ('', 'nan', 'None') THEN NULL ELSE spd_of_max_gust_flag END AS spd_of_max_gust_flag
    FROM climate_daily WHERE ec_station_id IN (SELECT sid FROM cids WHERE sid IS NOT NULL)
),
one AS (
    SELECT *, row_number() OVER (PARTITION BY ec_station_id, datetime ORDER BY max_temp ASC NULLS LAST, max_temp_flag ASC NULLS LAST, min_temp ASC NULLS LAST, min_temp_flag ASC NULLS LAST, mean_temp ASC NULLS LAST, mean_temp_flag ASC NULLS LAST, heat_deg_days ASC NULLS LAST, heat_deg_days_flag ASC NULLS LAST, cool_deg_days ASC NULLS LAST, cool_deg_days_flag ASC NULLS LAST, total_rain ASC NULLS LAST, total_rain_flag ASC NULLS LAST, total_snow ASC NULLS LAST, total_snow_flag ASC NULLS LAST, total_precip ASC NULLS LAST, total_precip_flag ASC NULLS LAST, snow_on_grnd ASC NULLS LAST, snow_on_grnd_flag ASC NULLS LAST, dir_of_max_gust ASC NULLS LAST, dir_of_max_gust_flag ASC NULLS LAST, spd_of_max_gust ASC NULLS LAST, spd_of_max_gust_flag ASC NULLS LAST, station_name ASC NULLS LAST) AS rn
    FROM cknown
    WHERE datetime BETWEEN (SELECT ws FROM wb) AND (SELECT we FROM wb)
),
inc AS (
    SELECT ec_station_id, datetime,
           round_even(max_temp * 100000.0, 0) / 100000.0 AS max_temp,
           max_temp_flag,
           round_even(min_temp * 100000.0, 0) / 100000.0 AS min_temp,
           min_temp_flag,
           round_even(mean_temp * 100000.0, 0) / 100000.0 AS mean_temp,
           mean_temp_flag,
           round_even(heat_deg_days * 100000.0, 0) / 100000.0 AS heat_deg_days,
           heat_deg_days_flag,
           round_even(cool_deg_days * 100000.0, 0) / 100000.0 AS cool_deg_days,
           cool_deg_days_flag,
           round_even(total_rain * 100000.0, 0) / 100000.0 AS total_rain,
           total_rain_flag,
           round_even(total_snow * 100000.0, 0) / 100000.0 AS total_snow,
           total_snow_flag,
           round_even(total_precip * 100000.0, 0) / 100000.0 AS total_precip,
           total_precip_flag,
           round_even(snow_on_grnd * 100000.0, 0) / 100000.0 AS snow_on_grnd,
           snow_on_grnd_flag,
           round_even(dir_of_max_gust * 100000.0, 0) / 100000.0 AS dir_of_max_gust,
           dir_of_max_gust_flag,
           round_even(spd_of_max_gust * 100000.0, 0) / 100000.0 AS spd_of_max_gust,
           spd_of_max_gust_flag,
           station_name
    FROM one WHERE rn = 1
),
stored AS (
    SELECT station.station_id AS sid, try_cast(substr(datetime, 1, 10) AS DATE) AS day, id,
           round_even(CASE WHEN isnan(max_temperature_c) THEN NULL ELSE max_temperature_c END * 100000.0, 0) / 100000.0 AS s0,
           CASE WHEN max_temp_flag IN ('', 'nan', 'None') THEN NULL ELSE max_temp_flag END AS s1,
           round_even(CASE WHEN isnan(min_temperature_c) THEN NULL ELSE min_temperature_c END * 100000.0, 0) / 100000.0 AS s2,
           CASE WHEN min_temperature_flag IN ('', 'nan', 'None') THEN NULL ELSE min_temperature_flag END AS s3,
           round_even(CASE WHEN isnan(mean_temperature_c) THEN NULL ELSE mean_temperature_c END * 100000.0, 0) / 100000.0 AS s4,
           CASE WHEN mean_temperature_flag IN ('', 'nan', 'None') THEN NULL ELSE mean_temperature_flag END AS s5,
           round_even(CASE WHEN isnan(heat_degree_days_c) THEN NULL ELSE heat_degree_days_c END * 100000.0, 0) / 100000.0 AS s6,
           CASE WHEN heat_degree_days_flag IN ('', 'nan', 'None') THEN NULL ELSE heat_degree_days_flag END AS s7,
           round_even(CASE WHEN isnan(cool_degree_days_c) THEN NULL ELSE cool_degree_days_c END * 100000.0, 0) / 100000.0 AS s8,
           CASE WHEN cool_degree_days_flag IN ('', 'nan', 'None') THEN NULL ELSE cool_degree_days_flag END AS s9,
           round_even(CASE WHEN isnan(total_rain_mm) THEN NULL ELSE total_rain_mm END * 100000.0, 0) / 100000.0 AS s10,
           CASE WHEN total_rain_flag IN ('', 'nan', 'None') THEN NULL ELSE total_rain_flag END AS s11,
           round_even(CASE WHEN isnan(total_snow_cm) THEN NULL ELSE total_snow_cm END * 100000.0, 0) / 100000.0 AS s12,
           CASE WHEN total_snow_flag IN ('', 'nan', 'None') THEN NULL ELSE total_snow_flag END AS s13,
           round_even(CASE WHEN isnan(total_precipitation_mm) THEN NULL ELSE total_precipitation_mm END * 100000.0, 0) / 100000.0 AS s14,
           CASE WHEN total_precipitation_flag IN ('', 'nan', 'None') THEN NULL ELSE total_precipitation_flag END AS s15,
           round_even(CASE WHEN isnan(snow_on_ground_cm) THEN NULL ELSE snow_on_ground_cm END * 100000.0, 0) / 100000.0 AS s16,
           CASE WHEN snow_on_ground_flag IN ('', 'nan', 'None') THEN NULL ELSE snow_on_ground_flag END AS s17,
           round_even(CASE WHEN isnan(direction_max_gust_tens_degree) THEN NULL ELSE direction_max_gust_tens_degree END * 100000.0, 0) / 100000.0 AS s18,
           CASE WHEN direction_max_gust_flag IN ('', 'nan', 'None') THEN NULL ELSE direction_max_gust_flag END AS s19,
           round_even(CASE WHEN isnan(speed_max_gust_kmh) THEN NULL ELSE speed_max_gust_kmh END * 100000.0, 0) / 100000.0 AS s20,
           CASE WHEN speed_max_gust_flag IN ('', 'nan', 'None') THEN NULL ELSE speed_max_gust_flag END AS s21
    FROM climate_records
),
labelled AS (
    SELECT i.ec_station_id, i.datetime, i.max_temp, i.max_temp_flag, i.min_temp, i.min_temp_flag, i.mean_temp, i.mean_temp_flag, i.heat_deg_days, i.heat_deg_days_flag, i.cool_deg_days, i.cool_deg_days_flag, i.total_rain, i.total_rain_flag, i.total_snow, i.total_snow_flag, i.total_precip, i.total_precip_flag, i.snow_on_grnd, i.snow_on_grnd_flag, i.dir_of_max_gust, i.dir_of_max_gust_flag, i.spd_of_max_gust, i.spd_of_max_gust_flag, count(s.id) AS n,
           coalesce(bool_or(s.id IS NOT NULL AND i.max_temp IS NOT DISTINCT FROM s.s0
                            AND i.max_temp_flag IS NOT DISTINCT FROM s.s1
                            AND i.min_temp IS NOT DISTINCT FROM s.s2
                            AND i.min_temp_flag IS NOT DISTINCT FROM s.s3
                            AND i.mean_temp IS NOT DISTINCT FROM s.s4
                            AND i.mean_temp_flag IS NOT DISTINCT FROM s.s5
                            AND i.heat_deg_days IS NOT DISTINCT FROM s.s6
                            AND i.heat_deg_days_flag IS NOT DISTINCT FROM s.s7
                            AND i.cool_deg_days IS NOT DISTINCT FROM s.s8
                            AND i.cool_deg_days_flag IS NOT DISTINCT FROM s.s9
                            AND i.total_rain IS NOT DISTINCT FROM s.s10
                            AND i.total_rain_flag IS NOT DISTINCT FROM s.s11
                            AND i.total_snow IS NOT DISTINCT FROM s.s12
                            AND i.total_snow_flag IS NOT DISTINCT FROM s.s13
                            AND i.total_precip IS NOT DISTINCT FROM s.s14
                            AND i.total_precip_flag IS NOT DISTINCT FROM s.s15
                            AND i.snow_on_grnd IS NOT DISTINCT FROM s.s16
                            AND i.snow_on_grnd_flag IS NOT DISTINCT FROM s.s17
                            AND i.dir_of_max_gust IS NOT DISTINCT FROM s.s18
                            AND i.dir_of_max_gust_flag IS NOT DISTINCT FROM s.s19
                            AND i.spd_of_max_gust IS NOT DISTINCT FROM s.s20
                            AND i.spd_of_max_gust_flag IS NOT DISTINCT FROM s.s21), false) AS eq,
           min(s.id) AS min_id
    FROM inc i LEFT JOIN stored s ON s.sid = i.ec_station_id AND s.day = i.datetime
    GROUP BY i.ec_station_id, i.datetime, i.max_temp, i.max_temp_flag, i.min_temp, i.min_temp_flag, i.mean_temp, i.mean_temp_flag, i.heat_deg_days, i.heat_deg_days_flag, i.cool_deg_days, i.cool_deg_days_flag, i.total_rain, i.total_rain_flag, i.total_snow, i.total_snow_flag, i.total_precip, i.total_precip_flag, i.snow_on_grnd, i.snow_on_grnd_flag, i.dir_of_max_gust, i.dir_of_max_gust_flag, i.spd_of_max_gust, i.spd_of_max_gust_flag
),
result AS (
    SELECT ec_station_id, datetime, max_temp, max_temp_flag, min_temp, min_temp_flag, mean_temp, mean_temp_flag, heat_deg_days, heat_deg_days_flag, cool_deg_days, cool_deg_days_flag, total_rain, total_rain_flag, total_snow, total_snow_flag, total_precip, total_precip_flag, snow_on_grnd, snow_on_grnd_flag, dir_of_max_gust, dir_of_max_gust_flag, spd_of_max_gust, spd_of_max_gust_flag,
           CASE WHEN n = 0 THEN 'insert' WHEN eq THEN 'unchanged' ELSE 'update' END AS action,
           CASE WHEN n > 0 AND NOT eq THEN min_id END AS id
    FROM labelled
)
SELECT * FROM result
) GROUP BY action
UNION ALL
SELECT 'hydro' AS feed, 'stations' AS stage, action, count(*) AS rows
FROM (
WITH as_of_year AS (
    SELECT CAST(year(max(d)) - 1 AS DOUBLE) AS cutoff FROM (
        SELECT "Date" AS d FROM hydro_flow UNION ALL SELECT "Date" FROM hydro_level
        UNION ALL SELECT "Date" FROM sensor_daily UNION ALL SELECT datetime FROM climate_daily) x
),
cat AS (
    SELECT STATION_NUMBER AS station_id, STATION_NAME AS location_name,
           CASE WHEN isnan(LONGITUDE) THEN NULL ELSE LONGITUDE END AS longitude, CASE WHEN isnan(LATITUDE) THEN NULL ELSE LATITUDE END AS latitude,
           CASE WHEN HYD_STATUS = 'ACTIVE-REALTIME' THEN 'ACTIVE' ELSE HYD_STATUS END AS monitoring_status
    FROM hydro_stations
),
one AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY location_name ASC NULLS LAST,
           longitude ASC NULLS LAST, latitude ASC NULLS LAST, monitoring_status ASC NULLS LAST) AS rn
    FROM cat
),
c AS (
    SELECT station_id, location_name, round_even(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END * 100000.0, 0) / 100000.0 AS longitude,
           round_even(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END * 100000.0, 0) / 100000.0 AS latitude, monitoring_status
    FROM one WHERE rn = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY id) AS rn
    FROM target_stations WHERE monitoring_type = 'SURFACE_WATER'
),
s AS (SELECT * FROM ranked WHERE rn = 1),
changes AS (
    SELECT c.station_id,
           CASE WHEN s.id IS NULL THEN 'create'
                WHEN c.monitoring_status IS NOT DISTINCT FROM s.monitoring_status
                 AND c.longitude IS NOT DISTINCT FROM round_even(CASE WHEN isnan(s.longitude) THEN NULL ELSE s.longitude END * 100000.0, 0) / 100000.0
                 AND c.latitude IS NOT DISTINCT FROM round_even(CASE WHEN isnan(s.latitude) THEN NULL ELSE s.latitude END * 100000.0, 0) / 100000.0 THEN 'unchanged'
                ELSE 'update' END AS action,
           s.id, c.monitoring_status, c.longitude, c.latitude,
           CASE WHEN s.id IS NULL THEN c.location_name ELSE s.location_name END AS location_name,
           CAST(CASE WHEN s.id IS NULL THEN 7 ELSE s.owner END AS BIGINT) AS owner
    FROM c LEFT JOIN s ON s.station_id = c.station_id
)
SELECT * FROM changes
) GROUP BY action
UNION ALL
SELECT 'hydro' AS feed, 'observations' AS stage, action, count(*) AS rows
FROM (
WITH wb AS (
    SELECT CAST(max(d) - 31 AS DATE) AS ws, max(d) AS we FROM (
        SELECT "Date" AS d FROM hydro_flow UNION ALL SELECT "Date" FROM hydro_level
        UNION ALL SELECT "Date" FROM sensor_daily UNION ALL SELECT datetime FROM climate_daily) x
),
hb AS (
    SELECT min(d) AS s, max(d) AS e
    FROM (SELECT "Date" AS d FROM hydro_flow UNION ALL SELECT "Date" FROM hydro_level)
),
hf AS (
    SELECT STATION_NUMBER, "Date", CASE WHEN isnan(Value) THEN NULL ELSE Value END AS flow, pub_status AS fs FROM hydro_flow
),
hl AS (
    SELECT STATION_NUMBER, "Date", CASE WHEN isnan(Value) THEN NULL ELSE Value END AS level, pub_status AS ls FROM hydro_level
),
hdaily AS (
    SELECT coalesce(hf.STATION_NUMBER, hl.STATION_NUMBER) AS STATION_NUMBER,
           coalesce(hf."Date", hl."Date") AS "Date", hf.flow, hl.level,
           coalesce(coalesce(hf.fs, hl.ls) = 'Published', false) AS pub_status
    FROM hf FULL OUTER JOIN hl ON hf.STATION_NUMBER = hl.STATION_NUMBER AND hf."Date" = hl."Date"
),
hknown AS (
    SELECT * FROM hdaily
    WHERE STATION_NUMBER IN (SELECT STATION_NUMBER FROM hydro_stations WHERE STATION_NUMBER IS NOT NULL)
),
one AS (
    SELECT *, row_number() OVER (PARTITION BY STATION_NUMBER, "Date" ORDER BY flow ASC NULLS LAST, level ASC NULLS LAST, pub_status ASC NULLS LAST) AS rn
    FROM hknown
    WHERE "Date" BETWEEN (SELECT ws FROM wb) AND (SELECT we FROM wb)
),
inc AS (
    SELECT STATION_NUMBER, "Date",
           round_even(flow * 100000.0, 0) / 100000.0 AS flow,
           round_even(level * 100000.0, 0) / 100000.0 AS level,
           pub_status
    FROM one WHERE rn = 1
),
stored AS (
    SELECT station.station_id AS sid, try_cast(substr(datetime, 1, 10) AS DATE) AS day, id,
           round_even(CASE WHEN isnan(water_flow_calibrated_mps) THEN NULL ELSE water_flow_calibrated_mps END * 100000.0, 0) / 100000.0 AS s0,
           round_even(CASE WHEN isnan(water_level_staff_gauge_calibrated) THEN NULL ELSE water_level_staff_gauge_calibrated END * 100000.0, 0) / 100000.0 AS s1,
           published AS s2
    FROM water_records
),
labelled AS (
    SELECT i.STATION_NUMBER, i."Date", i.flow, i.level, i.pub_status, count(s.id) AS n,
           coalesce(bool_or(s.id IS NOT NULL AND i.flow IS NOT DISTINCT FROM s.s0
                            AND i.level IS NOT DISTINCT FROM s.s1
                            AND i.pub_status IS NOT DISTINCT FROM s.s2), false) AS eq,
           min(s.id) AS min_id
    FROM inc i LEFT JOIN stored s ON s.sid = i.STATION_NUMBER AND s.day = i."Date"
    GROUP BY i.STATION_NUMBER, i."Date", i.flow, i.level, i.pub_status
),
result AS (
    SELECT STATION_NUMBER, "Date", flow, level, pub_status,
           CASE WHEN n = 0 THEN 'insert' WHEN eq THEN 'unchanged' ELSE 'update' END AS action,
           CASE WHEN n > 0 AND NOT eq THEN min_id END AS id
    FROM labelled
)
SELECT * FROM result
) GROUP BY action
