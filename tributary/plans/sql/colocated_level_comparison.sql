-- Daily levels of sensor sites against hydrometric stations within 10 km, by brute force.
WITH h AS (
    SELECT STATION_NUMBER, LATITUDE AS lat, LONGITUDE AS lon,
           row_number() OVER (PARTITION BY STATION_NUMBER ORDER BY LATITUDE, LONGITUDE) AS rn
    FROM hydro_stations WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL
),
s AS (
    SELECT station_id, lat, long AS lon,
           row_number() OVER (PARTITION BY station_id ORDER BY lat, long) AS rn
    FROM sensor_stations WHERE lat IS NOT NULL AND long IS NOT NULL
),
pairs AS (
    SELECT h.STATION_NUMBER, s.station_id,
           2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(s.lat) - radians(h.lat)) / 2), 2)
               + cos(radians(h.lat)) * cos(radians(s.lat))
                 * pow(sin((radians(s.lon) - radians(h.lon)) / 2), 2)))) AS distance_km
    FROM h, s WHERE h.rn = 1 AND s.rn = 1
),
near AS (SELECT * FROM pairs WHERE distance_km <= 10.0),
ldedup AS (SELECT DISTINCT STATION_NUMBER, "Date", Value, SYMBOL, pub_status FROM hydro_level),
hl AS (
    SELECT STATION_NUMBER, "Date", avg(CASE WHEN isnan(Value) THEN NULL ELSE Value END) AS level
    FROM ldedup GROUP BY 1, 2
),
sl AS (
    SELECT station_number AS station_id, "Date",
           max(CASE WHEN isnan(Value) THEN NULL ELSE Value END) AS sensor_level
    FROM sensor_daily WHERE Parameter = 'Water Level' GROUP BY 1, 2
)
SELECT n.STATION_NUMBER, n.station_id, any_value(n.distance_km) AS distance_km, count(*) AS n,
       avg(hl.level - sl.sensor_level) AS mean_diff
FROM near n
JOIN hl ON hl.STATION_NUMBER = n.STATION_NUMBER AND hl.level IS NOT NULL
JOIN sl ON sl.station_id = n.station_id AND sl."Date" = hl."Date" AND sl.sensor_level IS NOT NULL
GROUP BY 1, 2
