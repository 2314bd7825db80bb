-- The station table after a hydrometric station sync.
WITH as_of_year AS (
    SELECT CAST(year(max(d)) - 1 AS DOUBLE) AS cutoff FROM (
        SELECT "Date" AS d FROM hydro_flow UNION ALL SELECT "Date" FROM hydro_level
        UNION ALL SELECT "Date" FROM sensor_daily UNION ALL SELECT datetime FROM climate_daily) x
),
cat AS (
    SELECT STATION_NUMBER AS station_id, STATION_NAME AS location_name,
           CASE WHEN isnan(LONGITUDE) THEN NULL ELSE LONGITUDE END AS longitude, CASE WHEN isnan(LATITUDE) THEN NULL ELSE LATITUDE END AS latitude,
           CASE WHEN HYD_STATUS = 'ACTIVE-REALTIME' THEN 'ACTIVE' ELSE HYD_STATUS END AS monitoring_status
    FROM hydro_stations
),
one AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY location_name ASC NULLS LAST,
           longitude ASC NULLS LAST, latitude ASC NULLS LAST, monitoring_status ASC NULLS LAST) AS rn
    FROM cat
),
c AS (
    SELECT station_id, location_name, round_even(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END * 100000.0, 0) / 100000.0 AS longitude,
           round_even(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END * 100000.0, 0) / 100000.0 AS latitude, monitoring_status
    FROM one WHERE rn = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY id) AS rn
    FROM target_stations WHERE monitoring_type = 'SURFACE_WATER'
),
s AS (SELECT * FROM ranked WHERE rn = 1),
changes AS (
    SELECT c.station_id,
           CASE WHEN s.id IS NULL THEN 'create'
                WHEN c.monitoring_status IS NOT DISTINCT FROM s.monitoring_status
                 AND c.longitude IS NOT DISTINCT FROM round_even(CASE WHEN isnan(s.longitude) THEN NULL ELSE s.longitude END * 100000.0, 0) / 100000.0
                 AND c.latitude IS NOT DISTINCT FROM round_even(CASE WHEN isnan(s.latitude) THEN NULL ELSE s.latitude END * 100000.0, 0) / 100000.0 THEN 'unchanged'
                ELSE 'update' END AS action,
           s.id, c.monitoring_status, c.longitude, c.latitude,
           CASE WHEN s.id IS NULL THEN c.location_name ELSE s.location_name END AS location_name,
           CAST(CASE WHEN s.id IS NULL THEN 7 ELSE s.owner END AS BIGINT) AS owner
    FROM c LEFT JOIN s ON s.station_id = c.station_id
)
SELECT t.id, t.station_id, t.monitoring_type, t.owner, t.location_name,
       CASE WHEN u.id IS NULL THEN t.longitude ELSE u.longitude END AS longitude,
       CASE WHEN u.id IS NULL THEN t.latitude ELSE u.latitude END AS latitude,
       t.prov_terr_state_lc,
       CASE WHEN u.id IS NULL THEN t.monitoring_status ELSE u.monitoring_status END AS monitoring_status
FROM target_stations t LEFT JOIN (SELECT * FROM changes WHERE action = 'update') u ON u.id = t.id
UNION ALL
SELECT (SELECT max(id) FROM target_stations) + row_number() OVER (ORDER BY station_id) AS id,
       station_id, 'SURFACE_WATER', CAST(7 AS BIGINT), location_name, longitude, latitude, 'BC',
       monitoring_status
FROM changes WHERE action = 'create'
