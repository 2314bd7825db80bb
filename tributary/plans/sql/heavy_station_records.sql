-- The twenty stations holding the most stored water records.
SELECT station.station_id AS station_id, count(*) AS records
FROM water_records GROUP BY 1 ORDER BY records DESC, station_id LIMIT 20
