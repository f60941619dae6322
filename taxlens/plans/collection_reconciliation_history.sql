-- True-total collection rows for every run month from @FIRST@ to @LAST@.
WITH runs AS (
    SELECT CAST(strftime(r, '%Y%m') AS INTEGER) AS run_period, CAST(r AS TIMESTAMP) AS run_start,
           CAST(strftime(r - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS l
    FROM range(make_date(@FIRST@ // 100, @FIRST@ % 100, 1), make_date(@LAST@ // 100, @LAST@ % 100, 1) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(r)
), grp AS (
    SELECT DISTINCT nopd, nama_objek_usaha, kode_sudin FROM outlets
    WHERE nama_objek_usaha IS NOT NULL AND upper(nama_objek_usaha) NOT LIKE '%TUTUP%'
), vals AS (
    SELECT DISTINCT r.run_period, s.nopd, s.sum_trx, s.sum_omset
    FROM outlet_summary s JOIN runs r ON s.period = r.l WHERE s.nopd IS NOT NULL
), adj AS (
    SELECT r.run_period, a.nopd, COUNT(*) AS n, SUM(a.amount_adjust) AS total
    FROM (SELECT DISTINCT * FROM adjustments) a JOIN runs r ON a.period = r.l WHERE a.nopd IS NOT NULL GROUP BY ALL
), pay AS (
    SELECT nopd, SUM(setoran_pajak) AS total FROM (SELECT DISTINCT * FROM payments) WHERE nopd IS NOT NULL GROUP BY nopd
), rows_ AS (
    SELECT r.run_period, r.l, r.run_start, g.nopd, g.nama_objek_usaha AS nama_objek_pajak, g.kode_sudin,
           COALESCE(v1.sum_trx, 0) AS trx1, COALESCE(v1.sum_omset, 0) AS omset1,
           COALESCE(adj.n, 0) AS trx2, CAST(COALESCE(adj.total, 0) AS DECIMAL(38,2)) AS omset2,
           COALESCE(v3.sum_trx, 0) AS trx3, COALESCE(v3.sum_omset, 0) AS omset3,
           CAST(COALESCE(pay.total, 0) AS DECIMAL(38,2)) AS setoran,
           CAST(r.l % 100 AS INTEGER) AS masapajak, CAST(r.l // 100 AS INTEGER) AS tahunpajak
    FROM grp g
    CROSS JOIN runs r
    LEFT JOIN vals v1 ON v1.nopd = g.nopd AND v1.run_period = r.run_period
    LEFT JOIN vals v3 ON v3.nopd = g.nopd AND v3.run_period = r.run_period
    LEFT JOIN adj ON adj.nopd = g.nopd AND adj.run_period = r.run_period
    LEFT JOIN pay ON pay.nopd = g.nopd
)
SELECT run_period, nopd, nama_objek_pajak, kode_sudin, trx1, omset1, trx2, omset2, trx3, omset3, setoran,
       masapajak, tahunpajak, run_start AS created_at, run_start AS updated_at
FROM rows_
