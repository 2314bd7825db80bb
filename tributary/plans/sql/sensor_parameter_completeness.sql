-- Fitted sensors against reported parameters for every sensor site.
WITH st AS (
    SELECT station_id,
           bool_or(coalesce(water_temperature, false)) AS wt,
           bool_or(coalesce(staff_gauge, false)) AS sg,
           bool_or(coalesce(barometric_pressure, false)) AS bp
    FROM sensor_stations GROUP BY 1
),
fitted AS (
    SELECT station_id, 'Water Temperature' AS parameter, wt AS fitted FROM st
    UNION ALL SELECT station_id, 'Water Level', sg FROM st
    UNION ALL SELECT station_id, 'Pressure', bp FROM st
    UNION ALL SELECT station_id, 'Sensor Depth', true FROM st
),
rep AS (
    SELECT station_number AS station_id, Parameter AS parameter, count(DISTINCT "Date") AS days
    FROM sensor_daily WHERE Value IS NOT NULL AND NOT isnan(Value) GROUP BY 1, 2
)
SELECT f.station_id, f.parameter, f.fitted, coalesce(r.days, 0) AS days,
       (f.fitted AND coalesce(r.days, 0) = 0) OR (NOT f.fitted AND coalesce(r.days, 0) > 0) AS mismatch
FROM fitted f LEFT JOIN rep r ON f.station_id = r.station_id AND f.parameter = r.parameter
