-- Runs of consecutive days without a valid flow between reported days.
WITH days AS (
    SELECT DISTINCT STATION_NUMBER, "Date" FROM hydro_flow
    WHERE Value IS NOT NULL AND NOT isnan(Value)
),
p AS (
    SELECT STATION_NUMBER, "Date",
           lag("Date") OVER (PARTITION BY STATION_NUMBER ORDER BY "Date") AS prev
    FROM days
)
SELECT STATION_NUMBER, CAST(prev + 1 AS DATE) AS gap_start, CAST("Date" - 1 AS DATE) AS gap_end,
       CAST(("Date" - prev) - 1 AS INTEGER) AS days
FROM p WHERE "Date" - prev > 1
