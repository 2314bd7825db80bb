-- Climate daily rows of the whole history, unchanged.
SELECT ec_station_id, station_name, datetime, max_temp, max_temp_flag, min_temp, min_temp_flag, mean_temp, mean_temp_flag, heat_deg_days, heat_deg_days_flag, cool_deg_days, cool_deg_days_flag, total_rain, total_rain_flag, total_snow, total_snow_flag, total_precip, total_precip_flag, snow_on_grnd, snow_on_grnd_flag, dir_of_max_gust, dir_of_max_gust_flag, spd_of_max_gust, spd_of_max_gust_flag FROM climate_daily
