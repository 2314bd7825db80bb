-- Recent unpublished days per station over the 60 days ending at the latest reading.
WITH b AS (
    SELECT max(d) AS e
    FROM (SELECT "Date" AS d FROM hydro_flow UNION ALL SELECT "Date" FROM hydro_level)
),
f AS (SELECT STATION_NUMBER, "Date", pub_status AS fs FROM hydro_flow, b
      WHERE "Date" BETWEEN CAST(e - 59 AS DATE) AND e),
l AS (SELECT STATION_NUMBER, "Date", pub_status AS ls FROM hydro_level, b
      WHERE "Date" BETWEEN CAST(e - 59 AS DATE) AND e),
daily AS (
    SELECT coalesce(f.STATION_NUMBER, l.STATION_NUMBER) AS STATION_NUMBER,
           coalesce(f."Date", l."Date") AS "Date",
           coalesce(coalesce(f.fs, l.ls) = 'Published', false) AS pub_status
    FROM f FULL OUTER JOIN l ON f.STATION_NUMBER = l.STATION_NUMBER AND f."Date" = l."Date"
),
days AS (
    SELECT STATION_NUMBER, "Date", bool_or(pub_status) AS published FROM daily
    WHERE STATION_NUMBER IN (SELECT STATION_NUMBER FROM hydro_stations WHERE STATION_NUMBER IS NOT NULL)
    GROUP BY 1, 2
)
SELECT STATION_NUMBER, count(*) AS days, count(*) FILTER (WHERE NOT published) AS unpublished_days,
       min("Date") FILTER (WHERE NOT published) AS oldest_unpublished
FROM days GROUP BY 1
