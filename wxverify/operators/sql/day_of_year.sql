-- Day of year of each distinct observation date.
SELECT DISTINCT date, CAST(dayofyear(date) AS INTEGER) AS doy FROM isd_daily
