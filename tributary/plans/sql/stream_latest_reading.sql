-- Latest valid level per hydrometric station by date, with the rows seen.
WITH v AS (SELECT * FROM hydro_level WHERE Value IS NOT NULL AND NOT isnan(Value)),
m AS (SELECT STATION_NUMBER, max("Date") AS last_date, count(*) AS rows FROM v GROUP BY 1)
SELECT m.STATION_NUMBER, m.last_date,
       (SELECT max(Value) FROM v WHERE v.STATION_NUMBER = m.STATION_NUMBER AND v."Date" = m.last_date) AS last_value,
       m.rows
FROM m
