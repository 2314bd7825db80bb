-- Climate daily rows failing a check, one row per failing row and reason.
WITH checked AS (
    SELECT ec_station_id, datetime,
           ec_station_id NOT IN (SELECT CAST(CAST(station_id AS BIGINT) AS VARCHAR)
                                 FROM climate_stations WHERE station_id IS NOT NULL) AS unknown,
           coalesce(min_temp > max_temp, false) AS min_above_max,
           coalesce(total_rain < 0, false) OR coalesce(total_snow < 0, false)
             OR coalesce(total_precip < 0, false) OR coalesce(snow_on_grnd < 0, false)
             OR coalesce(spd_of_max_gust < 0, false) AS negative,
           coalesce(dir_of_max_gust < 1 OR dir_of_max_gust > 36, false) AS direction
    FROM climate_daily
)
SELECT ec_station_id, datetime, 'unknown_station' AS reason FROM checked WHERE unknown
UNION ALL SELECT ec_station_id, datetime, 'min_above_max' FROM checked WHERE min_above_max
UNION ALL SELECT ec_station_id, datetime, 'negative_amount' FROM checked WHERE negative
UNION ALL SELECT ec_station_id, datetime, 'direction_range' FROM checked WHERE direction
