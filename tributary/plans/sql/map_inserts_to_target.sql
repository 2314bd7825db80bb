-- Climate inserts under store column names with the upload's constant fields.
WITH 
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
SELECT r.ec_station_id AS station_id, r.datetime, i.station_name AS location_name,
       r.max_temp AS max_temperature_c, r.max_temp_flag AS max_temp_flag, r.min_temp AS min_temperature_c, r.min_temp_flag AS min_temperature_flag, r.mean_temp AS mean_temperature_c, r.mean_temp_flag AS mean_temperature_flag, r.heat_deg_days AS heat_degree_days_c, r.heat_deg_days_flag AS heat_degree_days_flag, r.cool_deg_days AS cool_degree_days_c, r.cool_deg_days_flag AS cool_degree_days_flag, r.total_rain AS total_rain_mm, r.total_rain_flag AS total_rain_flag, r.total_snow AS total_snow_cm, r.total_snow_flag AS total_snow_flag, r.total_precip AS total_precipitation_mm, r.total_precip_flag AS total_precipitation_flag, r.snow_on_grnd AS snow_on_ground_cm, r.snow_on_grnd_flag AS snow_on_ground_flag, r.dir_of_max_gust AS direction_max_gust_tens_degree, r.dir_of_max_gust_flag AS direction_max_gust_flag, r.spd_of_max_gust AS speed_max_gust_kmh, r.spd_of_max_gust_flag AS speed_max_gust_flag,
       CAST(8 AS BIGINT) AS owner, '' AS comments, true AS published
FROM result r JOIN inc i ON i.ec_station_id = r.ec_station_id AND i.datetime = r.datetime
WHERE r.action = 'insert'
