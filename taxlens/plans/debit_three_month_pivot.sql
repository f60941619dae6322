-- Success and failure totals of M-3, M-2 and M-1 for every ledger outlet, zero-filled.
WITH run AS (
    SELECT date_trunc('month', TIMESTAMP '@AS_OF@') AS m
), mon AS (
    SELECT strftime(m - INTERVAL 3 MONTH, '%m') AS m1, strftime(m - INTERVAL 3 MONTH, '%Y') AS y1,
           strftime(m - INTERVAL 2 MONTH, '%m') AS m2, strftime(m - INTERVAL 2 MONTH, '%Y') AS y2,
           strftime(m - INTERVAL 1 MONTH, '%m') AS m3, strftime(m - INTERVAL 1 MONTH, '%Y') AS y3
    FROM run
), keys AS (
    SELECT DISTINCT nop FROM debits WHERE nop IS NOT NULL
), sums AS (
    SELECT nop, CASE WHEN status = 3 THEN 3 ELSE 4 END AS outcome,
           SUM(transactionamount) FILTER (WHERE masapajak = m1 AND tahunpajak = y1) AS a1,
           SUM(transactionamount) FILTER (WHERE masapajak = m2 AND tahunpajak = y2) AS a2,
           SUM(transactionamount) FILTER (WHERE masapajak = m3 AND tahunpajak = y3) AS a3
    FROM debits, mon
    WHERE nop IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
)
SELECT k.nop AS nopd, o.status,
       CAST(COALESCE(s.a1, 0) AS DECIMAL(28,2)) AS autodebet_1,
       CAST(COALESCE(s.a2, 0) AS DECIMAL(28,2)) AS autodebet_2,
       CAST(COALESCE(s.a3, 0) AS DECIMAL(28,2)) AS autodebet_3
FROM keys k
CROSS JOIN (VALUES (3), (4)) o(status)
LEFT JOIN sums s ON s.nop = k.nop AND s.outcome = o.status
