-- Flow and level of the whole history joined per station and day.
WITH hf AS (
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
)
SELECT * FROM hdaily
