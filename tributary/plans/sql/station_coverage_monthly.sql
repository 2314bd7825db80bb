-- Share of days per month with a valid flow value.
WITH m AS (
    SELECT STATION_NUMBER, CAST(date_trunc('month', "Date") AS DATE) AS month,
           count(DISTINCT "Date") FILTER (WHERE Value IS NOT NULL AND NOT isnan(Value)) AS days_reported
    FROM hydro_flow GROUP BY 1, 2
)
SELECT STATION_NUMBER, month, days_reported,
       CAST(day(last_day(month)) AS INTEGER) AS days_in_month,
       days_reported / day(last_day(month)) AS coverage
FROM m
