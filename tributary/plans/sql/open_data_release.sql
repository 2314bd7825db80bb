-- Published observations, one row per measure, with their station's name and position.
WITH measures AS (
    SELECT 'SURFACE_WATER' AS monitoring_type, station_id, day, m.variable, m.value, m.flag
    FROM (SELECT *, unnest([
        {'variable': 'water_flow_calibrated_mps', 'value': water_flow_calibrated_mps, 'flag': NULL::VARCHAR},
        {'variable': 'water_level_staff_gauge_calibrated', 'value': water_level_staff_gauge_calibrated, 'flag': NULL::VARCHAR},
        {'variable': 'water_level_compensated_m', 'value': water_level_compensated_m, 'flag': NULL::VARCHAR},
        {'variable': 'barometric_pressure_m', 'value': barometric_pressure_m, 'flag': NULL::VARCHAR},
        {'variable': 'temperature_c', 'value': temperature_c, 'flag': NULL::VARCHAR}]) AS m
          FROM (SELECT *, station.station_id AS station_id, CAST(datetime[:10] AS DATE) AS day FROM water_records
                WHERE published AND station.station_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY station.station_id, datetime[:10] ORDER BY id) = 1))
    UNION ALL
    SELECT 'CLIMATE' AS monitoring_type, station_id, day, m.variable, m.value, m.flag
    FROM (SELECT *, unnest([
        {'variable': 'max_temperature_c', 'value': max_temperature_c, 'flag': nullif(nullif(nullif(max_temp_flag, ''), 'nan'), 'None')},
        {'variable': 'min_temperature_c', 'value': min_temperature_c, 'flag': nullif(nullif(nullif(min_temperature_flag, ''), 'nan'), 'None')},
        {'variable': 'mean_temperature_c', 'value': mean_temperature_c, 'flag': nullif(nullif(nullif(mean_temperature_flag, ''), 'nan'), 'None')},
        {'variable': 'heat_degree_days_c', 'value': heat_degree_days_c, 'flag': nullif(nullif(nullif(heat_degree_days_flag, ''), 'nan'), 'None')},
        {'variable': 'cool_degree_days_c', 'value': cool_degree_days_c, 'flag': nullif(nullif(nullif(cool_degree_days_flag, ''), 'nan'), 'None')},
        {'variable': 'total_rain_mm', 'value': total_rain_mm, 'flag': nullif(nullif(nullif(total_rain_flag, ''), 'nan'), 'None')},
        {'variable': 'total_snow_cm', 'value': total_snow_cm, 'flag': nullif(nullif(nullif(total_snow_flag, ''), 'nan'), 'None')},
        {'variable': 'total_precipitation_mm', 'value': total_precipitation_mm, 'flag': nullif(nullif(nullif(total_precipitation_flag, ''), 'nan'), 'None')},
        {'variable': 'snow_on_ground_cm', 'value': snow_on_ground_cm, 'flag': nullif(nullif(nullif(snow_on_ground_flag, ''), 'nan'), 'None')},
        {'variable': 'direction_max_gust_tens_degree', 'value': direction_max_gust_tens_degree, 'flag': nullif(nullif(nullif(direction_max_gust_flag, ''), 'nan'), 'None')},
        {'variable': 'speed_max_gust_kmh', 'value': speed_max_gust_kmh, 'flag': nullif(nullif(nullif(speed_max_gust_flag, ''), 'nan'), 'None')}]) AS m
          FROM (SELECT *, station.station_id AS station_id, CAST(datetime[:10] AS DATE) AS day FROM climate_records
                WHERE published AND station.station_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY station.station_id, datetime[:10] ORDER BY id) = 1))
),
places AS (
    SELECT monitoring_type, station_id, location_name,
           CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude,
           CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude
    FROM target_stations
    QUALIFY row_number() OVER (PARTITION BY monitoring_type, station_id ORDER BY id) = 1
)
SELECT m.*, p.location_name, p.longitude, p.latitude
FROM measures m LEFT JOIN places p USING (monitoring_type, station_id)
WHERE m.value IS NOT NULL AND NOT isnan(m.value)
