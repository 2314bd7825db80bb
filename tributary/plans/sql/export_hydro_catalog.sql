-- The cleaned hydrometric catalog: ten columns, status recoded.
SELECT STATION_NUMBER, STATION_NAME,
       CASE WHEN HYD_STATUS = 'ACTIVE-REALTIME' THEN 'ACTIVE' ELSE HYD_STATUS END AS STATION_STATUS,
       CASE WHEN isnan(DRAINAGE_AREA_GROSS) THEN NULL ELSE DRAINAGE_AREA_GROSS END AS DRAINAGE_AREA_GROSS, CASE WHEN isnan(DRAINAGE_AREA_EFFECT) THEN NULL ELSE DRAINAGE_AREA_EFFECT END AS DRAINAGE_AREA_EFFECT,
       RHBN, REAL_TIME, CASE WHEN isnan(LONGITUDE) THEN NULL ELSE LONGITUDE END AS LONGITUDE, CASE WHEN isnan(LATITUDE) THEN NULL ELSE LATITUDE END AS LATITUDE, CASE WHEN isnan(DATUM_ID) THEN NULL ELSE DATUM_ID END AS DATUM_ID
FROM hydro_stations
