-- Sensor sites with both coordinates.
SELECT * FROM sensor_stations
WHERE lat IS NOT NULL AND NOT isnan(lat) AND long IS NOT NULL AND NOT isnan(long)
