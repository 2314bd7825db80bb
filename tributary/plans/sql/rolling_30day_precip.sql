-- Trailing 30-day precipitation per climate station-day.
WITH dedup AS (SELECT DISTINCT * FROM climate_daily),
per_day AS (
    SELECT ec_station_id, datetime,
           max(CASE WHEN isnan(total_precip) THEN NULL ELSE total_precip END) AS p
    FROM dedup GROUP BY 1, 2
)
SELECT ec_station_id, datetime, sum(p) OVER w AS precip_30d, CAST(count(p) OVER w AS INTEGER) AS days_30d
FROM per_day
WINDOW w AS (PARTITION BY ec_station_id ORDER BY datetime
             RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
