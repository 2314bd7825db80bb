-- Prepared hydrometric rows, unrounded, of stations with no record in the padded window.
WITH hb AS (
    SELECT min(d) AS s, max(d) AS e
    FROM (SELECT "Date" AS d FROM hydro_flow UNION ALL SELECT "Date" FROM hydro_level)
),
hf AS (
    SELECT STATION_NUMBER, "Date", CASE WHEN isnan(Value) THEN NULL ELSE Value END AS flow, pub_status AS fs FROM hydro_flow
),
hl AS (
    SELECT STATION_NUMBER, "Date", CASE WHEN isnan(Value) THEN NULL ELSE Value END AS level, pub_status AS ls FROM hydro_level
),
hdaily AS (
    SELECT coalesce(hf.STATION_NUMBER, hl.STATION_NUMBER) AS STATION_NUMBER,
           coalesce(hf."Date", hl."Date") AS "Date", hf.flow, hl.level,
           coalesce(coalesce(hf.fs, hl.ls) = 'Published', false) AS pub_status
    FROM hf FULL OUTER JOIN hl ON hf.STATION_NUMBER = hl.STATION_NUMBER AND hf."Date" = hl."Date"
),
hknown AS (
    SELECT * FROM hdaily
    WHERE STATION_NUMBER IN (SELECT STATION_NUMBER FROM hydro_stations WHERE STATION_NUMBER IS NOT NULL)
)
SELECT * FROM hknown h
WHERE NOT EXISTS (
    SELECT 1 FROM water_records r, hb
    WHERE r.station.station_id = h.STATION_NUMBER
      AND try_cast(substr(r.datetime, 1, 10) AS DATE) BETWEEN CAST(hb.s - 1 AS DATE) AND CAST(hb.e + 1 AS DATE))
