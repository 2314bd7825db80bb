-- Each climate catalog station labelled create, update or unchanged against the station table.
WITH as_of_year AS (
    SELECT CAST(year(max(d)) - 1 AS DOUBLE) AS cutoff FROM (
        SELECT "Date" AS d FROM hydro_flow UNION ALL SELECT "Date" FROM hydro_level
        UNION ALL SELECT "Date" FROM sensor_daily UNION ALL SELECT datetime FROM climate_daily) x
),
cat AS (
    SELECT CAST(CAST(station_id AS BIGINT) AS VARCHAR) AS station_id, name AS location_name,
           longitude_decimal AS longitude, latitude_decimal AS latitude,
           CASE WHEN greatest(CASE WHEN CAST(dly_last_year AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE dly_last_year END, CASE WHEN CAST(hly_last_year AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE hly_last_year END) >= (SELECT cutoff FROM as_of_year)
                THEN 'ACTIVE' ELSE 'DISCONTINUED' END AS monitoring_status
    FROM climate_stations WHERE station_id IS NOT NULL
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
    FROM target_stations WHERE monitoring_type = 'CLIMATE'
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
           CAST(CASE WHEN s.id IS NULL THEN 8 ELSE s.owner END AS BIGINT) AS owner
    FROM c LEFT JOIN s ON s.station_id = c.station_id
)
SELECT * FROM changes
