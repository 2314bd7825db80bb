-- Daily temperatures against the median of the five nearest stations.
WITH temps AS (
    SELECT ec_station_id, datetime, avg(mean_temp) AS temperature
    FROM (SELECT DISTINCT * FROM climate_daily) WHERE mean_temp IS NOT NULL AND NOT isnan(mean_temp)
    GROUP BY ec_station_id, datetime
),
points AS (
    SELECT CAST(CAST(station_id AS BIGINT) AS VARCHAR) AS sid,
           min((latitude_decimal, longitude_decimal)) AS place
    FROM climate_stations
    WHERE station_id IS NOT NULL AND CAST(station_id AS VARCHAR) <> 'nan'
      AND latitude_decimal IS NOT NULL AND CAST(latitude_decimal AS VARCHAR) <> 'nan'
      AND longitude_decimal IS NOT NULL AND CAST(longitude_decimal AS VARCHAR) <> 'nan'
    GROUP BY 1 HAVING sid IN (SELECT ec_station_id FROM temps)
),
places AS (SELECT sid, radians(place[1]) AS lat, radians(place[2]) AS lon FROM points),
around AS (
    SELECT a.sid, b.sid AS neighbour
    FROM places a JOIN places b ON a.sid <> b.sid
    QUALIFY row_number() OVER (PARTITION BY a.sid ORDER BY 12742 * asin(least(1, sqrt(
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))), b.sid) <= 5
),
compared AS (
    SELECT t.ec_station_id, t.datetime, t.temperature, t.temperature - median(n.temperature) AS difference
    FROM temps t JOIN around a ON a.sid = t.ec_station_id
    JOIN temps n ON n.ec_station_id = a.neighbour AND n.datetime = t.datetime
    GROUP BY t.ec_station_id, t.datetime, t.temperature HAVING count(*) >= 3
),
deviations AS (
    SELECT *, difference - median(difference) OVER (PARTITION BY ec_station_id) AS deviation FROM compared
)
SELECT *, abs(deviation) > 10.01 AS suspect FROM deviations
