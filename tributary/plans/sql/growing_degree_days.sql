-- Growing degree days above 5 C with their running total within each year.
WITH dedup AS (SELECT DISTINCT * FROM climate_daily),
per_day AS (SELECT ec_station_id, datetime, max(mean_temp) AS t FROM dedup GROUP BY 1, 2),
g AS (
    SELECT ec_station_id, datetime,
           CASE WHEN t IS NULL THEN NULL ELSE greatest(t - 5.0, 0.0) END AS gdd
    FROM per_day
)
SELECT ec_station_id, datetime, gdd,
       sum(coalesce(gdd, 0.0)) OVER (PARTITION BY ec_station_id, year(datetime) ORDER BY datetime
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gdd_cum
FROM g
