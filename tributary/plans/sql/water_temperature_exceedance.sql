-- Runs of consecutive days with daily water temperature above 15 C per sensor site.
WITH daily AS (
    SELECT station_number, "Date", max(CASE WHEN isnan(Value) THEN NULL ELSE Value END) AS t
    FROM sensor_daily WHERE Parameter = 'Water Temperature' GROUP BY 1, 2
),
hot AS (
    SELECT *, "Date" - CAST(row_number() OVER (PARTITION BY station_number ORDER BY "Date") AS INTEGER) AS island
    FROM daily WHERE t > 15.0
)
SELECT station_number, min("Date") AS run_start, max("Date") AS run_end,
       CAST(count(*) AS INTEGER) AS days, max(t) AS peak
FROM hot GROUP BY station_number, island
