-- Outlet ids per broken rule, with how many of the id's rows break it.
WITH v AS (
    SELECT nopd, npwpd, nama_objek_usaha, alamat, kode_sudin, kode_jenis_usaha, status_live, COUNT(*) AS copies
    FROM outlets GROUP BY ALL
), k AS (
    SELECT v.*, COUNT(*) OVER (PARTITION BY nopd) AS variants FROM v
), r AS (
    SELECT nopd, 'name_missing' AS rule, copies FROM k WHERE nama_objek_usaha IS NULL
    UNION ALL SELECT nopd, 'stage_missing', copies FROM k WHERE status_live IS NULL
    UNION ALL SELECT nopd, 'key_conflict', copies FROM k WHERE variants >= 2
    UNION ALL SELECT nopd, 'row_repeated', copies FROM k WHERE copies >= 2
)
SELECT nopd, rule, SUM(copies) AS copies FROM r GROUP BY nopd, rule
