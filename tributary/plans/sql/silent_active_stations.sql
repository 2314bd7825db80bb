-- Stations the store marks ACTIVE with no feed reading in the 60 days ending at the latest reading.
WITH heard_all AS (
    SELECT STATION_NUMBER AS station_id, "Date" AS d, 'SURFACE_WATER' AS monitoring_type FROM hydro_flow
    UNION ALL SELECT STATION_NUMBER, "Date", 'SURFACE_WATER' FROM hydro_level
    UNION ALL SELECT station_number, "Date", 'SURFACE_WATER' FROM sensor_daily
    UNION ALL SELECT ec_station_id, datetime, 'CLIMATE' FROM climate_daily
),
b AS (SELECT max(d) AS e FROM heard_all),
heard AS (
    SELECT station_id, monitoring_type, max(d) AS last_reading FROM heard_all GROUP BY 1, 2
),
active AS (
    SELECT DISTINCT station_id, monitoring_type FROM target_stations
    WHERE monitoring_status = 'ACTIVE' AND monitoring_type IN ('SURFACE_WATER', 'CLIMATE')
)
SELECT a.station_id, a.monitoring_type, h.last_reading,
       CAST((SELECT e FROM b) - h.last_reading AS INTEGER) AS days_silent
FROM active a LEFT JOIN heard h ON h.station_id = a.station_id AND h.monitoring_type = a.monitoring_type
WHERE h.last_reading IS NULL OR h.last_reading < (SELECT e FROM b) - 59
