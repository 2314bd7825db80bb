-- Nearest climate station of every located hydrometric station, by brute force.
WITH h AS (
    SELECT STATION_NUMBER, LATITUDE AS lat, LONGITUDE AS lon,
           row_number() OVER (PARTITION BY STATION_NUMBER ORDER BY LATITUDE, LONGITUDE) AS rn
    FROM hydro_stations WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL
),
c AS (
    SELECT CAST(CAST(station_id AS BIGINT) AS VARCHAR) AS cid, latitude_decimal AS lat,
           longitude_decimal AS lon
    FROM climate_stations
    WHERE station_id IS NOT NULL AND latitude_decimal IS NOT NULL AND longitude_decimal IS NOT NULL
),
d AS (
    SELECT h.STATION_NUMBER, c.cid,
           2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(c.lat) - radians(h.lat)) / 2), 2)
               + cos(radians(h.lat)) * cos(radians(c.lat))
                 * pow(sin((radians(c.lon) - radians(h.lon)) / 2), 2)))) AS distance_km
    FROM h, c WHERE h.rn = 1
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY STATION_NUMBER ORDER BY distance_km, cid) AS k FROM d
)
SELECT STATION_NUMBER, cid AS climate_station_id, distance_km FROM r WHERE k = 1
