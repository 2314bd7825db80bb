-- Catalog stations listed more than once with differing synced attributes.
WITH cat AS (
    SELECT 'hydro' AS feed, STATION_NUMBER AS station_id, STATION_NAME AS name,
           CASE WHEN isnan(LATITUDE) THEN NULL ELSE LATITUDE END AS lat,
           CASE WHEN isnan(LONGITUDE) THEN NULL ELSE LONGITUDE END AS lon, HYD_STATUS AS status
    FROM hydro_stations
    UNION ALL
    SELECT 'sensor', station_id, station_name, lat, long,
           strftime(end_date, '%Y-%m-%d %H:%M:%S') FROM sensor_stations
    UNION ALL
    SELECT 'climate', CAST(CAST(station_id AS BIGINT) AS VARCHAR), name, latitude_decimal,
           longitude_decimal,
           concat_ws('/', CAST(dly_last_year AS VARCHAR), CAST(hly_last_year AS VARCHAR))
    FROM climate_stations WHERE station_id IS NOT NULL
),
g AS (
    SELECT feed, station_id, count(*) AS copies,
           count(DISTINCT {'n': name, 'a': lat, 'o': lon, 's': status}) AS variants,
           count(DISTINCT {'n': name}) AS names, count(DISTINCT {'a': lat, 'o': lon}) AS locations,
           count(DISTINCT {'s': status}) AS statuses
    FROM cat GROUP BY 1, 2
)
SELECT * FROM g WHERE variants > 1
