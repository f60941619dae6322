WITH variants AS (
    SELECT o.*, count(*) AS copies, o.nama_objek_usaha IS NOT NULL AS named, o.status_live IS NOT NULL AS staged FROM outlets o GROUP BY ALL
), newest AS (
    SELECT * FROM outlet_changes QUALIFY row_number() OVER (PARTITION BY nopd ORDER BY changed_at DESC, change_id DESC) = 1
), master AS (
    SELECT v.nopd, v.kode_jenis_usaha FROM variants v LEFT JOIN newest n ON n.nopd = v.nopd
        AND (n.npwpd, n.nama_objek_usaha, n.alamat, n.kode_sudin, n.kode_jenis_usaha, n.status_live)
            IS NOT DISTINCT FROM (v.npwpd, v.nama_objek_usaha, v.alamat, v.kode_sudin, v.kode_jenis_usaha, v.status_live)
    WHERE v.nopd IN (SELECT nopd FROM outlets WHERE upper(nama_objek_usaha) NOT LIKE '%TUTUP%' AND status_live IN (4, 5, 6))
    QUALIFY row_number() OVER (PARTITION BY v.nopd ORDER BY n.nopd IS NULL, copies DESC, named DESC, staged DESC, v.status_live DESC,
        v.npwpd DESC NULLS LAST, v.nama_objek_usaha DESC NULLS LAST, v.alamat DESC NULLS LAST, v.kode_sudin DESC NULLS LAST, v.kode_jenis_usaha DESC NULLS LAST) = 1
), active AS (
    SELECT DISTINCT nopd, active_at FROM device_updates WHERE active_at < TIMESTAMP '@AS_OF@' AND nopd IN (SELECT nopd FROM master)
), gaps AS (
    SELECT *, active_at - lag(active_at) OVER (PARTITION BY nopd ORDER BY active_at) > INTERVAL 2 DAY AS gap FROM active
), numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY nopd ORDER BY active_at) AS spell FROM gaps
), spells AS (
    SELECT nopd, spell, date_sub('day', min(active_at), max(active_at)) AS days, max(active_at) AS last,
           max(spell) OVER (PARTITION BY nopd) > spell AS followed FROM numbered GROUP BY nopd, spell
), typed AS (
    SELECT kode_jenis_usaha, days, followed OR last < TIMESTAMP '@AS_OF@' - INTERVAL 2 DAY AS ended FROM spells JOIN master USING (nopd)
), steps AS (
    SELECT e.kode_jenis_usaha, e.days, e.ended,
           (SELECT count(*) FROM typed t WHERE t.kode_jenis_usaha IS NOT DISTINCT FROM e.kode_jenis_usaha AND t.days >= e.days) AS at_risk
    FROM (SELECT kode_jenis_usaha, days, count(*) AS ended FROM typed WHERE ended GROUP BY ALL) e
)
SELECT s.kode_jenis_usaha, s.days, s.at_risk, s.ended,
       (SELECT product(1 - t.ended / t.at_risk) FROM steps t WHERE t.kode_jenis_usaha IS NOT DISTINCT FROM s.kode_jenis_usaha AND t.days <= s.days) AS survival
FROM steps s
