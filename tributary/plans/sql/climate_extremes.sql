-- Yearly extremes per climate station with the earliest date reaching each.
WITH y AS (
    SELECT *, CAST(year(datetime) AS INTEGER) AS yr,
           max(max_temp) OVER (PARTITION BY ec_station_id, year(datetime)) AS hx,
           min(min_temp) OVER (PARTITION BY ec_station_id, year(datetime)) AS cx,
           max(total_precip) OVER (PARTITION BY ec_station_id, year(datetime)) AS wx
    FROM climate_daily
)
SELECT ec_station_id, yr AS year,
       max(max_temp) AS hottest, min(datetime) FILTER (WHERE max_temp = hx) AS hottest_date,
       min(min_temp) AS coldest, min(datetime) FILTER (WHERE min_temp = cx) AS coldest_date,
       max(total_precip) AS wettest, min(datetime) FILTER (WHERE total_precip = wx) AS wettest_date
FROM y GROUP BY ec_station_id, yr
