-- Monthly climate summary per station over distinct rows.
WITH dedup AS (SELECT DISTINCT * FROM climate_daily)
SELECT ec_station_id, CAST(date_trunc('month', datetime) AS DATE) AS month,
       count(DISTINCT datetime) AS days,
       avg(max_temp) AS mean_max, avg(min_temp) AS mean_min, avg(mean_temp) AS mean_mean,
       sum(total_precip) AS total_precip, sum(heat_deg_days) AS heat_deg_days,
       sum(cool_deg_days) AS cool_deg_days,
       count(DISTINCT datetime) FILTER (WHERE mean_temp IS NULL) AS missing_temp_days
FROM dedup GROUP BY 1, 2
