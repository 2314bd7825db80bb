-- Days per station and month crossing zero, and frost days.
SELECT ec_station_id, CAST(date_trunc('month', datetime) AS DATE) AS month,
       count(DISTINCT datetime) FILTER (WHERE max_temp > 0 AND min_temp < 0) AS freeze_thaw_days,
       count(DISTINCT datetime) FILTER (WHERE min_temp < 0) AS frost_days
FROM climate_daily GROUP BY 1, 2
