WITH devices AS (
    SELECT DISTINCT nopd, iphost, longitude AS latitude, latitude AS longitude
    FROM (FROM registry_resto UNION ALL BY NAME FROM registry_parking UNION ALL BY NAME FROM registry_entertainment) WHERE active = 'Y'
), placed AS (
    SELECT *, CAST(trim(latitude) AS DOUBLE) AS lat, CAST(trim(longitude) AS DOUBLE) AS lon FROM devices
    WHERE regexp_full_match(trim(latitude), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(trim(longitude), '-?[0-9]+(\.[0-9]+)?')
), spots AS (
    SELECT DISTINCT nopd, CAST(trim(latitude) AS DOUBLE) AS lat, CAST(trim(longitude) AS DOUBLE) AS lon FROM agents
    WHERE nopd IS NOT NULL AND regexp_full_match(trim(latitude), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(trim(longitude), '-?[0-9]+(\.[0-9]+)?')
), pairs AS (
    SELECT d.*, s.nopd AS other,
           2 * 6371 * asin(sqrt(least(1, sin(radians(s.lat - d.lat) / 2) ** 2
               + cos(radians(d.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - d.lon) / 2) ** 2))) AS km
    FROM placed d, spots s
    WHERE d.lat <> 0 AND d.lon <> 0 AND s.lat <> 0 AND s.lon <> 0 AND abs(d.lat) <= 90 AND abs(s.lat) <= 90 AND abs(d.lon) <= 180 AND abs(s.lon) <= 180
)
SELECT nopd, iphost, latitude, longitude, min(km) FILTER (other = nopd) AS own_km, min({'km': km, 'nopd': other}).nopd AS nearest_nopd, min(km) AS nearest_km
FROM pairs GROUP BY nopd, iphost, latitude, longitude HAVING min(km) FILTER (other = nopd) > 1
