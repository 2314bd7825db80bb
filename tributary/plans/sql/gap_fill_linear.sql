-- Linear interpolation of daily levels across gaps of at most seven days.
WITH ldedup AS (
    SELECT DISTINCT STATION_NUMBER, "Date", Value, SYMBOL, pub_status FROM hydro_level
),
lper_day AS (
    SELECT STATION_NUMBER, "Date", avg(CASE WHEN isnan(Value) THEN NULL ELSE Value END) AS level
    FROM ldedup GROUP BY STATION_NUMBER, "Date"
),
ldaily AS (SELECT * FROM lper_day WHERE level IS NOT NULL),
p AS (
    SELECT STATION_NUMBER, "Date" AS d1, level AS v1,
           lag("Date") OVER w AS d0, lag(level) OVER w AS v0
    FROM ldaily WINDOW w AS (PARTITION BY STATION_NUMBER ORDER BY "Date")
),
short AS (SELECT * FROM p WHERE d1 - d0 BETWEEN 2 AND 8),
filled AS (
    SELECT STATION_NUMBER, d0, v0, d1, v1,
           CAST(unnest(generate_series(CAST(d0 + 1 AS TIMESTAMP), CAST(d1 - 1 AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS "Date"
    FROM short
)
SELECT STATION_NUMBER, "Date", v0 + (v1 - v0) * (("Date" - d0) / (d1 - d0)) AS level
FROM filled
