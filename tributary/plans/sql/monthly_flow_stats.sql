-- Monthly statistics of daily flows (mean of valid values per day after
-- collapsing exact repeated rows).
WITH dedup AS (
    SELECT DISTINCT STATION_NUMBER, "Date", Value, SYMBOL, pub_status FROM hydro_flow
),
per_day AS (
    SELECT STATION_NUMBER, "Date",
           avg(CASE WHEN isnan(Value) THEN NULL ELSE Value END) AS flow,
           bool_or(pub_status = 'Published') AS published
    FROM dedup GROUP BY STATION_NUMBER, "Date"
),
daily AS (SELECT * FROM per_day WHERE flow IS NOT NULL)
SELECT STATION_NUMBER, CAST(date_trunc('month', "Date") AS DATE) AS month,
       count(*) AS days, avg(flow) AS mean_flow, min(flow) AS min_flow, max(flow) AS max_flow,
       count(*) FILTER (WHERE coalesce(published, false)) AS published_days
FROM daily GROUP BY 1, 2
