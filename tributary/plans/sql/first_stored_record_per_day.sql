-- The lowest-id stored water record of each station and day, with the day's record count.
SELECT station.station_id AS station_id, try_cast(substr(datetime, 1, 10) AS DATE) AS day,
       min(id) AS id, count(*) AS n
FROM water_records GROUP BY 1, 2
