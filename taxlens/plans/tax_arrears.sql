-- Open outlets paying less than the tax due in closed months: months, total shortfall, latest month, current run.
WITH run AS (
    SELECT CAST(strftime(date_trunc('month', TIMESTAMP '@AS_OF@'), '%Y%m') AS INTEGER) AS m,
           CAST(strftime(date_trunc('month', TIMESTAMP '@AS_OF@') - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS prev
), members AS (
    SELECT DISTINCT nopd FROM outlets
    WHERE nama_objek_usaha IS NOT NULL AND upper(nama_objek_usaha) NOT LIKE '%TUTUP%'
), due AS (
    SELECT nopd, period, SUM(sum_pajak) AS tax_due
    FROM (SELECT DISTINCT s.* FROM outlet_summary s, run WHERE s.nopd IS NOT NULL AND s.period < run.m)
    GROUP BY ALL HAVING SUM(sum_pajak) > 0
), paid AS (
    SELECT nopd, period, SUM(setoran_pajak) AS tax_paid
    FROM (SELECT DISTINCT p.* FROM payments p, run WHERE p.nopd IS NOT NULL AND p.period IS NOT NULL AND p.period < run.m)
    GROUP BY ALL
), short AS (
    SELECT d.nopd, d.period, d.tax_due - COALESCE(p.tax_paid, 0) AS shortfall
    FROM due d JOIN members USING (nopd) LEFT JOIN paid p ON p.nopd = d.nopd AND p.period = d.period
    WHERE d.tax_due - COALESCE(p.tax_paid, 0) > 0
), islands AS (
    SELECT *, (period // 100) * 12 + period % 100 - ROW_NUMBER() OVER (PARTITION BY nopd ORDER BY period) AS island FROM short
), runs AS (
    SELECT nopd, island, COUNT(*) AS len, MAX(period) AS run_end, SUM(shortfall) AS shortfall FROM islands GROUP BY ALL
)
SELECT nopd, SUM(len) AS months_in_arrears, CAST(SUM(shortfall) AS DECIMAL(28,2)) AS total_shortfall,
       CAST(MAX(run_end) AS INTEGER) AS latest_month,
       CAST(COALESCE(MAX(len) FILTER (WHERE run_end = run.prev), 0) AS INTEGER) AS current_streak
FROM runs, run GROUP BY nopd
