-- The climate inventory with the numeric station id as integer text.
SELECT name, province, climate_id, CAST(CAST(station_id AS BIGINT) AS VARCHAR) AS station_id, wmo_id, tc_id,
       latitude_decimal, longitude_decimal, latitude_dms, longitude_dms, elevation_m, first_year, last_year,
       hly_first_year, hly_last_year, dly_first_year, dly_last_year, mly_first_year, mly_last_year
FROM climate_stations
