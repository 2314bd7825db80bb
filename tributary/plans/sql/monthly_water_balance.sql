-- Monthly runoff depth of gauged catchments against the precipitation around their gauges.
WITH flow AS (
    SELECT STATION_NUMBER, Date, avg(Value) AS flow
    FROM (SELECT DISTINCT * FROM hydro_flow) WHERE Value IS NOT NULL AND NOT isnan(Value) GROUP BY ALL
),
precip AS (
    SELECT ec_station_id AS sid, datetime AS Date, avg(total_precip) AS precip
    FROM (SELECT DISTINCT * FROM climate_daily) WHERE total_precip IS NOT NULL AND NOT isnan(total_precip) GROUP BY ALL
),
gauges AS (
    SELECT STATION_NUMBER, min((LATITUDE, LONGITUDE, DRAINAGE_AREA_GROSS)) AS g FROM hydro_stations
    WHERE CAST(LATITUDE AS VARCHAR) <> 'nan' AND CAST(LONGITUDE AS VARCHAR) <> 'nan'
      AND CAST(DRAINAGE_AREA_GROSS AS VARCHAR) <> 'nan' AND DRAINAGE_AREA_GROSS > 0
    GROUP BY STATION_NUMBER
),
stations AS (
    SELECT CAST(CAST(station_id AS BIGINT) AS VARCHAR) AS sid, min((latitude_decimal, longitude_decimal)) AS s
    FROM climate_stations
    WHERE CAST(station_id AS VARCHAR) <> 'nan' AND CAST(latitude_decimal AS VARCHAR) <> 'nan'
      AND CAST(longitude_decimal AS VARCHAR) <> 'nan'
    GROUP BY 1
),
pairs AS (
    SELECT STATION_NUMBER, sid, 12742 * asin(least(1, sqrt(
               sin(radians(s[1] - g[1]) / 2) ** 2
               + cos(radians(g[1])) * cos(radians(s[1])) * sin(radians(s[2] - g[2]) / 2) ** 2))) AS km
    FROM gauges, stations
),
rain AS (
    SELECT STATION_NUMBER, Date, sum(precip / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS precip
    FROM pairs JOIN precip USING (sid) WHERE km <= 100 GROUP BY STATION_NUMBER, Date
),
sums AS (
    SELECT STATION_NUMBER, CAST(date_trunc('month', Date) AS DATE) AS month, count(*) AS days,
           sum(flow * 86.4 / g[3]) AS runoff_mm, sum(precip) AS precip_mm
    FROM flow JOIN gauges USING (STATION_NUMBER) JOIN rain USING (STATION_NUMBER, Date) GROUP BY ALL
)
SELECT *, CASE WHEN precip_mm <> 0 THEN runoff_mm / precip_mm END AS ratio FROM sums
