-- Stations stored more than once under one id and monitoring type.
SELECT station_id, monitoring_type, count(*) AS copies, min(id) AS kept_id,
       count(DISTINCT owner) AS owners
FROM target_stations GROUP BY 1, 2 HAVING count(*) >= 2
