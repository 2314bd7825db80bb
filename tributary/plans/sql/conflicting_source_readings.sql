-- Station-days held more than once with different (Value, pub_status) pairs.
WITH rows_all AS (
    SELECT 'flow' AS source, STATION_NUMBER, "Date", Value, pub_status FROM hydro_flow
    UNION ALL SELECT 'level', STATION_NUMBER, "Date", Value, pub_status FROM hydro_level
),
g AS (
    SELECT source, STATION_NUMBER, "Date", count(*) AS copies,
           count(DISTINCT {'v': Value, 's': pub_status}) AS variants,
           min(CASE WHEN isnan(Value) THEN NULL ELSE Value END) AS min_value,
           max(CASE WHEN isnan(Value) THEN NULL ELSE Value END) AS max_value
    FROM rows_all GROUP BY 1, 2, 3
)
SELECT * FROM g WHERE variants > 1
