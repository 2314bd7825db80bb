-- Wide sensor rows of catalog sites with coordinates.
WITH sites AS (
    SELECT station_id FROM sensor_stations
    WHERE lat IS NOT NULL AND NOT isnan(lat) AND long IS NOT NULL AND NOT isnan(long)
),
swide AS (
    SELECT station_number, station_name, "Date" AS datetime,
           max(CASE WHEN Parameter = 'Water Level' AND NOT isnan(Value) THEN Value END) AS water_level,
           max(CASE WHEN Parameter = 'Water Temperature' AND NOT isnan(Value) THEN Value END) AS water_temperature,
           max(CASE WHEN Parameter = 'Sensor Depth' AND NOT isnan(Value) THEN Value END) AS sensor_depth,
           max(CASE WHEN Parameter = 'Pressure' AND NOT isnan(Value) THEN Value END) AS pressure
    FROM sensor_daily WHERE Parameter IS NOT NULL AND Parameter <> 'Air Temperature'
    GROUP BY 1, 2, 3
),
sknown AS (
    SELECT * FROM swide WHERE station_number IN (SELECT station_id FROM sites WHERE station_id IS NOT NULL)
)
SELECT * FROM sknown
