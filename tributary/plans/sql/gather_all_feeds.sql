-- Row counts of the six exports for the 32 days ending at the latest reading.
WITH b AS (
    SELECT max(d) AS e, CAST(max(d) - 31 AS DATE) AS s FROM (
        SELECT "Date" AS d FROM hydro_flow UNION ALL SELECT "Date" FROM hydro_level
        UNION ALL SELECT "Date" FROM sensor_daily UNION ALL SELECT datetime FROM climate_daily) x
),
hf AS (
    SELECT STATION_NUMBER, "Date", CASE WHEN isnan(Value) THEN NULL ELSE Value END AS flow, pub_status AS fs FROM hydro_flow, b WHERE "Date" BETWEEN b.s AND b.e
),
hl AS (
    SELECT STATION_NUMBER, "Date", CASE WHEN isnan(Value) THEN NULL ELSE Value END AS level, pub_status AS ls FROM hydro_level, b WHERE "Date" BETWEEN b.s AND b.e
),
hdaily AS (
    SELECT coalesce(hf.STATION_NUMBER, hl.STATION_NUMBER) AS STATION_NUMBER,
           coalesce(hf."Date", hl."Date") AS "Date", hf.flow, hl.level,
           coalesce(coalesce(hf.fs, hl.ls) = 'Published', false) AS pub_status
    FROM hf FULL OUTER JOIN hl ON hf.STATION_NUMBER = hl.STATION_NUMBER AND hf."Date" = hl."Date"
),
swide AS (
    SELECT station_number, station_name, "Date" AS datetime,
           max(CASE WHEN Parameter = 'Water Level' AND NOT isnan(Value) THEN Value END) AS water_level,
           max(CASE WHEN Parameter = 'Water Temperature' AND NOT isnan(Value) THEN Value END) AS water_temperature,
           max(CASE WHEN Parameter = 'Sensor Depth' AND NOT isnan(Value) THEN Value END) AS sensor_depth,
           max(CASE WHEN Parameter = 'Pressure' AND NOT isnan(Value) THEN Value END) AS pressure
    FROM sensor_daily JOIN b ON "Date" BETWEEN b.s AND b.e WHERE Parameter IS NOT NULL AND Parameter <> 'Air Temperature'
    GROUP BY 1, 2, 3
),
counts AS (
    SELECT 'export_hydro_catalog' AS export, (SELECT count(*) FROM hydro_stations) AS rows, 1 AS daily
    UNION ALL SELECT 'export_sensor_catalog', (SELECT count(*) FROM sensor_stations
        WHERE lat IS NOT NULL AND NOT isnan(lat) AND long IS NOT NULL AND NOT isnan(long)), 0
    UNION ALL SELECT 'export_climate_catalog', (SELECT count(*) FROM climate_stations), 0
    UNION ALL SELECT 'export_hydro_daily', (SELECT count(*) FROM hdaily), 1
    UNION ALL SELECT 'export_sensor_daily', (SELECT count(*) FROM swide), 1
    UNION ALL SELECT 'export_climate_daily', (SELECT count(*) FROM climate_daily, b
        WHERE datetime BETWEEN b.s AND b.e), 1
)
SELECT export, rows, CASE WHEN export LIKE '%catalog' THEN true ELSE rows > 0 END AS written FROM counts
