-- Display date in 2023 of each climatology day of year.
WITH doys AS (
    SELECT DISTINCT CAST(dayofyear(date) AS INTEGER) AS doy FROM isd_daily
    WHERE temperature_maximum IS NOT NULL AND temperature_maximum <> 9999.9e0)
SELECT doy, CAST(DATE '2023-01-01' + (doy - 1) AS DATE) AS clim_date FROM doys
