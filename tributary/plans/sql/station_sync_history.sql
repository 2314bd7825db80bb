-- Creations and changes of stations over the sync runs, with the values before and after.
WITH listed AS (
    SELECT monitoring_type, station_id, run_date, monitoring_status,
           round_even(CASE WHEN NOT isnan(longitude) THEN longitude END * 100000.0, 0) / 100000.0 AS longitude,
           round_even(CASE WHEN NOT isnan(latitude) THEN latitude END * 100000.0, 0) / 100000.0 AS latitude
    FROM sync_catalog_entries
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY monitoring_type, station_id, run_date)
),
replayed AS (
    SELECT *, lag(monitoring_status) OVER w AS old_status, lag(longitude) OVER w AS old_longitude,
           lag(latitude) OVER w AS old_latitude, row_number() OVER w = 1 AS created
    FROM listed
    WINDOW w AS (PARTITION BY monitoring_type, station_id ORDER BY run_date)
)
SELECT monitoring_type, station_id,
       row_number() OVER (PARTITION BY monitoring_type, station_id ORDER BY run_date) AS change_no,
       run_date, CASE WHEN created THEN 'create' ELSE 'update' END AS action,
       old_status, monitoring_status, old_longitude, longitude, old_latitude, latitude
FROM replayed
WHERE created OR monitoring_status IS DISTINCT FROM old_status
   OR longitude IS DISTINCT FROM old_longitude OR latitude IS DISTINCT FROM old_latitude
