-- Outlets connected through a shared taxpayer or a shared active device address, by reachability.
WITH RECURSIVE devices AS (
    SELECT DISTINCT nopd, iphost
    FROM (SELECT * FROM registry_resto WHERE active = 'Y'
          UNION ALL SELECT * FROM registry_parking WHERE active = 'Y'
          UNION ALL SELECT * FROM registry_entertainment WHERE active = 'Y')
), nodes AS (
    SELECT nopd AS node FROM outlets WHERE nopd IS NOT NULL
    UNION SELECT nopd FROM devices WHERE nopd IS NOT NULL
), links AS (
    SELECT DISTINCT a.nopd AS u, b.nopd AS v FROM outlets a JOIN outlets b ON a.npwpd = b.npwpd
    WHERE a.nopd IS NOT NULL AND b.nopd IS NOT NULL AND a.nopd <> b.nopd
    UNION
    SELECT DISTINCT a.nopd, b.nopd FROM devices a JOIN devices b ON a.iphost = b.iphost
    WHERE a.nopd IS NOT NULL AND b.nopd IS NOT NULL AND a.nopd <> b.nopd
), reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, l.v FROM reach r JOIN links l ON l.u = r.other
)
SELECT node AS nopd, MIN(other) AS group_id, COUNT(*) AS group_size
FROM reach GROUP BY node HAVING COUNT(*) >= 2
