-- Monthly turnover per outlet beside the previous calendar month's, with change and growth.
WITH monthly AS (
    SELECT nopd, period, SUM(sum_omset) AS omset
    FROM (SELECT DISTINCT * FROM outlet_summary WHERE nopd IS NOT NULL)
    GROUP BY nopd, period
)
SELECT m.nopd, m.period, CAST(m.omset AS DECIMAL(28,2)) AS omset, CAST(p.omset AS DECIMAL(28,2)) AS prev_omset,
       CAST(m.omset - p.omset AS DECIMAL(29,2)) AS omset_change,
       CASE WHEN p.omset <> 0 THEN CAST(m.omset - p.omset AS DOUBLE) / CAST(p.omset AS DOUBLE) END AS growth
FROM monthly m
LEFT JOIN monthly p
  ON p.nopd = m.nopd
 AND p.period = CAST(strftime(make_date(m.period // 100, m.period % 100, 1) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)
