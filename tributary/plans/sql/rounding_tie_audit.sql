-- Values whose scaling by 10^5 is exactly halfway between two integers.
SELECT 'flow' AS source, STATION_NUMBER, "Date", Value,
       round_even(Value * 100000.0, 0) / 100000.0 AS rounded
FROM hydro_flow
WHERE Value IS NOT NULL AND NOT isnan(Value) AND Value * 100000.0 - floor(Value * 100000.0) = 0.5
UNION ALL
SELECT 'level', STATION_NUMBER, "Date", Value, round_even(Value * 100000.0, 0) / 100000.0
FROM hydro_level
WHERE Value IS NOT NULL AND NOT isnan(Value) AND Value * 100000.0 - floor(Value * 100000.0) = 0.5
