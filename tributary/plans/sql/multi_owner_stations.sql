-- Per station and owner, for stations whose records come from two or more owners.
WITH per_owner AS (
    SELECT station.station_id AS station_id, owner, count(*) AS records,
           min(try_cast(substr(datetime, 1, 10) AS DATE)) AS first_day,
           max(try_cast(substr(datetime, 1, 10) AS DATE)) AS last_day
    FROM water_records GROUP BY 1, 2
)
SELECT * FROM per_owner
WHERE station_id IN (SELECT station_id FROM per_owner GROUP BY 1 HAVING count(*) >= 2)
