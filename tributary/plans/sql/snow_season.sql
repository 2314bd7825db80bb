-- Snow-cover season (July to June, named by its starting year) per climate station.
SELECT ec_station_id,
       CAST(year(datetime) - CASE WHEN month(datetime) < 7 THEN 1 ELSE 0 END AS INTEGER) AS season,
       min(datetime) AS first_cover, max(datetime) AS last_cover,
       count(DISTINCT datetime) AS cover_days
FROM climate_daily WHERE snow_on_grnd > 0
GROUP BY 1, 2
