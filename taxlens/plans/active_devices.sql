-- Distinct active devices over the three registries, axes swapped back, with the number of registries listing each.
SELECT nopd, iphost, latitude, longitude, CAST(COUNT(DISTINCT registry) AS INTEGER) AS registries
FROM (
    SELECT nopd, iphost, NULLIF(longitude, '0.00') AS latitude, NULLIF(latitude, '0.00') AS longitude, 1 AS registry
    FROM registry_resto WHERE active = 'Y'
    UNION ALL
    SELECT nopd, iphost, NULLIF(longitude, '0.00'), NULLIF(latitude, '0.00'), 2 FROM registry_parking WHERE active = 'Y'
    UNION ALL
    SELECT nopd, iphost, NULLIF(longitude, '0.00'), NULLIF(latitude, '0.00'), 3 FROM registry_entertainment WHERE active = 'Y'
)
GROUP BY nopd, iphost, latitude, longitude
