-- Ten open outlets with the highest last-month turnover per district office.
WITH run AS (
    SELECT CAST(strftime(date_trunc('month', TIMESTAMP '@AS_OF@') - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS l
), cand AS (
    SELECT DISTINCT kode_sudin, nopd FROM outlets
    WHERE nama_objek_usaha IS NOT NULL AND upper(nama_objek_usaha) NOT LIKE '%TUTUP%'
), turnover AS (
    SELECT nopd, SUM(sum_omset) AS omset
    FROM (SELECT DISTINCT s.* FROM outlet_summary s, run WHERE s.period = run.l AND s.nopd IS NOT NULL)
    GROUP BY nopd HAVING SUM(sum_omset) IS NOT NULL
), ranked AS (
    SELECT c.kode_sudin, c.nopd, t.omset,
           ROW_NUMBER() OVER (PARTITION BY c.kode_sudin ORDER BY t.omset DESC, c.nopd ASC) AS rank_no
    FROM cand c JOIN turnover t ON t.nopd = c.nopd
)
SELECT kode_sudin, CAST(rank_no AS INTEGER) AS rank_no, nopd, CAST(omset AS DECIMAL(28,2)) AS omset
FROM ranked WHERE rank_no <= 10
