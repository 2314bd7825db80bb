-- Raw flow and level rows failing a check, one row per failing row and reason.
WITH rows_all AS (
    SELECT 'flow' AS source, STATION_NUMBER, "Date", Value, pub_status FROM hydro_flow
    UNION ALL SELECT 'level', STATION_NUMBER, "Date", Value, pub_status FROM hydro_level
),
g AS (
    SELECT source, STATION_NUMBER, "Date", count(DISTINCT {'v': Value, 's': pub_status}) AS variants
    FROM rows_all GROUP BY 1, 2, 3
),
checked AS (
    SELECT r.*,
           r.STATION_NUMBER NOT IN (SELECT STATION_NUMBER FROM hydro_stations
                                    WHERE STATION_NUMBER IS NOT NULL) AS unknown,
           r.Value IS NULL OR isnan(r.Value) AS missing,
           g.variants > 1 AS conflict
    FROM rows_all r JOIN g ON r.source = g.source AND r.STATION_NUMBER = g.STATION_NUMBER
                          AND r."Date" = g."Date"
)
SELECT source, STATION_NUMBER, "Date", Value, pub_status, 'unknown_station' AS reason FROM checked WHERE unknown
UNION ALL
SELECT source, STATION_NUMBER, "Date", Value, pub_status, 'missing_value' FROM checked WHERE missing
UNION ALL
SELECT source, STATION_NUMBER, "Date", Value, pub_status, 'conflicting_copy' FROM checked WHERE conflict
