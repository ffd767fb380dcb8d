-- The whole station table.
SELECT station, station_name, country, state, icao, latitude, longitude, elevation, begin_date, end_date
FROM weather_stations
