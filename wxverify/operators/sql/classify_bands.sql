-- Map colour bands of observed daily tmax and precipitation.
WITH daily AS (
    SELECT CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station, date,
           (max(temperature_maximum) - 32e0) * 5e0 / 9e0 AS tmax, sum(precipitation) * 25.4e0 AS precip
    FROM isd_daily
    WHERE temperature_maximum IS NOT NULL AND temperature_maximum <> 9999.9e0
      AND precipitation IS NOT NULL AND precipitation <> 99.9e0
    GROUP BY 1, 2)
SELECT station, date,
       CASE WHEN tmax IS NULL THEN NULL ELSE CAST((SELECT count(*) FROM unnest(
           [15e0, 17.5e0, 20e0, 22.5e0, 25e0, 27.5e0, 30e0, 32.5e0, 35e0, 37.5e0, 40e0]) AS t(e)
           WHERE e <= tmax) AS INTEGER) END AS tmax_band,
       CASE WHEN precip IS NULL THEN NULL ELSE CAST((SELECT count(*) FROM unnest(
           [0e0, 5e0, 10e0, 20e0, 30e0, 40e0, 50e0, 70e0, 90e0, 120e0, 150e0, 200e0, 250e0]) AS t(e)
           WHERE e <= precip) AS INTEGER) END AS precip_band
FROM daily
