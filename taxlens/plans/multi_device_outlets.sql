-- Outlets with two or more distinct active device addresses.
WITH active_device AS (
    SELECT DISTINCT nopd, iphost, NULLIF(longitude, '0.00') AS latitude, NULLIF(latitude, '0.00') AS longitude
    FROM (SELECT nopd, iphost, longitude, latitude, active FROM registry_resto
          UNION ALL SELECT nopd, iphost, longitude, latitude, active FROM registry_parking
          UNION ALL SELECT nopd, iphost, longitude, latitude, active FROM registry_entertainment)
    WHERE active = 'Y'
)
SELECT nopd, COUNT(DISTINCT iphost) AS devices, COUNT(*) AS device_rows
FROM active_device GROUP BY nopd HAVING COUNT(DISTINCT iphost) >= 2
