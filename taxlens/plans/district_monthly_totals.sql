-- Reporting outlets, turnover, tax due and tax paid per district office and month, for open outlets.
WITH members AS (
    SELECT DISTINCT kode_sudin, nopd FROM outlets
    WHERE nama_objek_usaha IS NOT NULL AND upper(nama_objek_usaha) NOT LIKE '%TUTUP%'
), srows AS (
    SELECT DISTINCT * FROM outlet_summary WHERE nopd IS NOT NULL
), rep AS (
    SELECT m.kode_sudin, s.period, COUNT(DISTINCT m.nopd) AS reporting_outlets,
           SUM(s.sum_omset) AS omset, SUM(s.sum_pajak) AS pajak
    FROM members m JOIN srows s ON s.nopd = m.nopd GROUP BY ALL
), pay AS (
    SELECT m.kode_sudin, p.period, SUM(p.setoran_pajak) AS paid
    FROM members m JOIN (SELECT DISTINCT * FROM payments WHERE period IS NOT NULL) p ON p.nopd = m.nopd
    GROUP BY ALL
)
SELECT rep.kode_sudin, rep.period, rep.reporting_outlets,
       CAST(COALESCE(rep.omset, 0) AS DECIMAL(28,2)) AS omset, CAST(COALESCE(rep.pajak, 0) AS DECIMAL(28,2)) AS pajak,
       CAST(COALESCE(pay.paid, 0) AS DECIMAL(28,2)) AS paid
FROM rep LEFT JOIN pay ON pay.kode_sudin IS NOT DISTINCT FROM rep.kode_sudin AND pay.period = rep.period
