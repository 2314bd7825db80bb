-- Share of source station-days per month that the store holds.
WITH hd AS (
    SELECT DISTINCT coalesce(f.STATION_NUMBER, l.STATION_NUMBER) AS STATION_NUMBER,
           coalesce(f."Date", l."Date") AS "Date"
    FROM hydro_flow f FULL OUTER JOIN hydro_level l
      ON f.STATION_NUMBER = l.STATION_NUMBER AND f."Date" = l."Date"
),
src AS (
    SELECT * FROM hd
    WHERE STATION_NUMBER IN (SELECT STATION_NUMBER FROM hydro_stations WHERE STATION_NUMBER IS NOT NULL)
),
stored AS (
    SELECT DISTINCT station.station_id AS sid, try_cast(substr(datetime, 1, 10) AS DATE) AS day
    FROM water_records
),
m AS (
    SELECT s.STATION_NUMBER, CAST(date_trunc('month', s."Date") AS DATE) AS month,
           count(*) AS source_days, count(st.sid) AS stored_days
    FROM src s LEFT JOIN stored st ON st.sid = s.STATION_NUMBER AND st.day = s."Date"
    GROUP BY 1, 2
)
SELECT STATION_NUMBER, month, source_days, stored_days, stored_days / source_days AS share FROM m
