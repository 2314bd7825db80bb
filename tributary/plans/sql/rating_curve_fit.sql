-- Least-squares power-law rating curve ln(flow) = ln(a) + b ln(level).
WITH dedup AS (
    SELECT DISTINCT STATION_NUMBER, "Date", Value, SYMBOL, pub_status FROM hydro_flow
),
per_day AS (
    SELECT STATION_NUMBER, "Date",
           avg(CASE WHEN isnan(Value) THEN NULL ELSE Value END) AS flow,
           bool_or(pub_status = 'Published') AS published
    FROM dedup GROUP BY STATION_NUMBER, "Date"
),
daily AS (SELECT * FROM per_day WHERE flow IS NOT NULL),
ldedup AS (
    SELECT DISTINCT STATION_NUMBER, "Date", Value, SYMBOL, pub_status FROM hydro_level
),
lper_day AS (
    SELECT STATION_NUMBER, "Date", avg(CASE WHEN isnan(Value) THEN NULL ELSE Value END) AS level
    FROM ldedup GROUP BY STATION_NUMBER, "Date"
),
ldaily AS (SELECT * FROM lper_day WHERE level IS NOT NULL),
samples AS (
    SELECT d.STATION_NUMBER, ln(d.flow) AS y, ln(l.level) AS x
    FROM daily d JOIN ldaily l ON d.STATION_NUMBER = l.STATION_NUMBER AND d."Date" = l."Date"
    WHERE d.flow > 0 AND l.level > 0
)
SELECT STATION_NUMBER, exp(regr_intercept(y, x)) AS a, regr_slope(y, x) AS b,
       regr_count(y, x) AS n, regr_r2(y, x) AS r2
FROM samples GROUP BY 1 HAVING regr_count(y, x) >= 10
