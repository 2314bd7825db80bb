-- Stations each feed has prepared incoming rows for over its whole history.
WITH hd AS (
    SELECT coalesce(f.STATION_NUMBER, l.STATION_NUMBER) AS sid
    FROM hydro_flow f FULL OUTER JOIN hydro_level l
      ON f.STATION_NUMBER = l.STATION_NUMBER AND f."Date" = l."Date"
),
sw AS (
    SELECT DISTINCT station_number, station_name, "Date" FROM sensor_daily
    WHERE Parameter IS NOT NULL AND Parameter <> 'Air Temperature'
),
sensor_sites AS (
    SELECT station_id FROM sensor_stations
    WHERE lat IS NOT NULL AND NOT isnan(lat) AND long IS NOT NULL AND NOT isnan(long)
),
climate_ids AS (
    SELECT CAST(CAST(station_id AS BIGINT) AS VARCHAR) AS sid FROM climate_stations
    WHERE station_id IS NOT NULL AND NOT isnan(station_id)
)
SELECT 'hydro' AS feed, sid AS station_id, count(*) AS rows FROM hd
WHERE sid IN (SELECT STATION_NUMBER FROM hydro_stations WHERE STATION_NUMBER IS NOT NULL)
GROUP BY sid
UNION ALL
SELECT 'sensor', station_number, count(*) FROM sw
WHERE station_number IN (SELECT station_id FROM sensor_sites WHERE station_id IS NOT NULL)
GROUP BY station_number
UNION ALL
SELECT 'climate', ec_station_id, count(*) FROM climate_daily
WHERE ec_station_id IN (SELECT sid FROM climate_ids WHERE sid IS NOT NULL)
GROUP BY ec_station_id
