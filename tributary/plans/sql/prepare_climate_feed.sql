-- Climate daily rows of catalog stations with missing flags made null.
WITH cids AS (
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
)
SELECT * FROM cknown
