-- Lowest complete seven-day mean flow per station and calendar year.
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
rolled AS (
    SELECT STATION_NUMBER, "Date", avg(flow) OVER w AS m, count(*) OVER w AS n
    FROM daily
    WINDOW w AS (PARTITION BY STATION_NUMBER ORDER BY "Date"
                 RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
),
complete AS (SELECT *, CAST(year("Date") AS INTEGER) AS year FROM rolled WHERE n = 7),
lo AS (SELECT *, min(m) OVER (PARTITION BY STATION_NUMBER, year) AS low FROM complete)
SELECT STATION_NUMBER, year, min(m) AS min_7day_mean,
       min("Date") FILTER (WHERE m = low) AS end_date
FROM lo GROUP BY 1, 2
