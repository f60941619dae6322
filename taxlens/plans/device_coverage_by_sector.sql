-- Monitored open outlets per business type with an agent, an active device, or both.
WITH devices AS (
    SELECT DISTINCT nopd
    FROM (SELECT nopd, active FROM registry_resto
          UNION ALL SELECT nopd, active FROM registry_parking
          UNION ALL SELECT nopd, active FROM registry_entertainment)
    WHERE active = 'Y'
),
members AS (
    SELECT DISTINCT kode_jenis_usaha, nopd FROM outlets
    WHERE nama_objek_usaha IS NOT NULL AND upper(nama_objek_usaha) NOT LIKE '%TUTUP%' AND status_live IN (4, 5, 6)
), flags AS (
    SELECT m.kode_jenis_usaha, m.nopd,
           EXISTS (SELECT 1 FROM agents a WHERE a.nopd = m.nopd) AS has_agent,
           EXISTS (SELECT 1 FROM devices d WHERE d.nopd = m.nopd) AS has_device
    FROM members m
)
SELECT kode_jenis_usaha, COUNT(*) AS outlets, COUNT(*) FILTER (WHERE has_agent) AS with_agent,
       COUNT(*) FILTER (WHERE has_device) AS with_device, COUNT(*) FILTER (WHERE has_agent AND has_device) AS with_both
FROM flags GROUP BY kode_jenis_usaha
