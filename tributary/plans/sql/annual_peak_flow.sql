-- Peak daily flow per station and water year (October to September, named
-- by its ending year), with the earliest date reaching it.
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
wy AS (
    SELECT *, CAST(year("Date") + CASE WHEN month("Date") >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year
    FROM daily
),
mx AS (SELECT *, max(flow) OVER (PARTITION BY STATION_NUMBER, water_year) AS peak FROM wy)
SELECT STATION_NUMBER, water_year, max(flow) AS peak_flow,
       min("Date") FILTER (WHERE flow = peak) AS peak_date, count(*) AS days
FROM mx GROUP BY 1, 2
