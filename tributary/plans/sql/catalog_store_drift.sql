-- Catalog stations missing from the store, and stored feed stations in no catalog.
WITH catalog AS (
    SELECT DISTINCT station_id, monitoring_type FROM (
        SELECT STATION_NUMBER AS station_id, 'SURFACE_WATER' AS monitoring_type FROM hydro_stations
        UNION ALL SELECT station_id, 'SURFACE_WATER' FROM sensor_stations
        UNION ALL SELECT CAST(CAST(station_id AS BIGINT) AS VARCHAR), 'CLIMATE'
                  FROM climate_stations WHERE station_id IS NOT NULL
    ) c WHERE station_id IS NOT NULL
),
stored AS (
    SELECT DISTINCT station_id, monitoring_type FROM target_stations
    WHERE monitoring_type IN ('SURFACE_WATER', 'CLIMATE')
)
SELECT station_id, monitoring_type, 'catalog_only' AS side FROM catalog c
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.station_id = c.station_id
                  AND s.monitoring_type = c.monitoring_type)
UNION ALL
SELECT station_id, monitoring_type, 'store_only' FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE s.station_id = c.station_id
                  AND s.monitoring_type = c.monitoring_type)
