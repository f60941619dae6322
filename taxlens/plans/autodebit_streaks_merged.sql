-- Three-month streaks with every failure code merged into one failure total per outlet.
WITH run AS (
    SELECT date_trunc('month', TIMESTAMP '@AS_OF@') AS m
), mon AS (
    SELECT strftime(m - INTERVAL 3 MONTH, '%m') AS m1, strftime(m - INTERVAL 3 MONTH, '%Y') AS y1,
           strftime(m - INTERVAL 2 MONTH, '%m') AS m2, strftime(m - INTERVAL 2 MONTH, '%Y') AS y2,
           strftime(m - INTERVAL 1 MONTH, '%m') AS m3, strftime(m - INTERVAL 1 MONTH, '%Y') AS y3
    FROM run
), cand AS (
    SELECT nop, CASE WHEN status = 3 THEN 3 ELSE 4 END AS status,
           COALESCE(SUM(transactionamount) FILTER (WHERE masapajak = m1 AND tahunpajak = y1), 0) AS a1,
           COALESCE(SUM(transactionamount) FILTER (WHERE masapajak = m2 AND tahunpajak = y2), 0) AS a2,
           COALESCE(SUM(transactionamount) FILTER (WHERE masapajak = m3 AND tahunpajak = y3), 0) AS a3
    FROM debits, mon
    WHERE nop IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
)
SELECT nop AS nopd, status, CAST(a1 AS DECIMAL(28,2)) AS autodebet_1, CAST(a2 AS DECIMAL(28,2)) AS autodebet_2,
       CAST(a3 AS DECIMAL(28,2)) AS autodebet_3, mon.m3 AS masapajak, mon.y3 AS tahunpajak,
       TIMESTAMP '@AS_OF@' AS created_at, TIMESTAMP '@AS_OF@' AS updated_at
FROM cand, mon
WHERE a1 <> 0 AND a2 <> 0 AND a3 <> 0
