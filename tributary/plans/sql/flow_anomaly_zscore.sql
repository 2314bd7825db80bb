-- Daily flows scored against the station's flows of the same calendar month.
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
stats AS (
    SELECT STATION_NUMBER, "Date", flow,
           avg(flow) OVER w AS m, stddev_samp(flow) OVER w AS s, count(*) OVER w AS n
    FROM daily
    WINDOW w AS (PARTITION BY STATION_NUMBER, month("Date"))
)
SELECT STATION_NUMBER, "Date", flow, (flow - m) / s AS z, abs((flow - m) / s) > 3 AS anomalous
FROM stats WHERE n >= 10 AND s > 0
