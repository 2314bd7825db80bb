-- Readings whose station id is in no raw catalog of its feed.
WITH rows_all AS (
    SELECT 'hydro_flow' AS source, STATION_NUMBER AS station_id, "Date" AS day FROM hydro_flow
    UNION ALL SELECT 'hydro_level', STATION_NUMBER, "Date" FROM hydro_level
    UNION ALL SELECT 'sensor_daily', station_number, "Date" FROM sensor_daily
    UNION ALL SELECT 'climate_daily', ec_station_id, datetime FROM climate_daily
),
ids AS (
    SELECT 'hydro_flow' AS source, STATION_NUMBER AS station_id FROM hydro_stations
    UNION ALL SELECT 'hydro_level', STATION_NUMBER FROM hydro_stations
    UNION ALL SELECT 'sensor_daily', station_id FROM sensor_stations
    UNION ALL SELECT 'climate_daily', CAST(CAST(station_id AS BIGINT) AS VARCHAR)
              FROM climate_stations WHERE station_id IS NOT NULL
)
SELECT r.source, r.station_id, count(*) AS rows, min(r.day) AS first_date, max(r.day) AS last_date
FROM rows_all r
WHERE NOT EXISTS (SELECT 1 FROM ids i WHERE i.source = r.source AND i.station_id = r.station_id)
GROUP BY 1, 2
