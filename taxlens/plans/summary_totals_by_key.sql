-- Rows, distinct rows and totals per (outlet, month) of the summary.
SELECT nopd, period, COUNT(*) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT d.* FROM outlet_summary d
                              WHERE d.nopd IS NOT DISTINCT FROM s.nopd AND d.period = s.period)) AS n_distinct,
       COALESCE(SUM(sum_trx), 0) AS sum_trx, CAST(COALESCE(SUM(sum_omset), 0) AS DECIMAL(28,2)) AS sum_omset,
       CAST(COALESCE(SUM(sum_pajak), 0) AS DECIMAL(28,2)) AS sum_pajak, MAX(lastupdate_today) AS last_update
FROM outlet_summary s
GROUP BY nopd, period
