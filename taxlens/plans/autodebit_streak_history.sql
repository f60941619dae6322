-- Three-month streaks for every run month from @FIRST@ to @LAST@, stamped with the run's first instant.
WITH runs AS (
    SELECT CAST(r AS DATE) AS run_start
    FROM range(make_date(@FIRST@ // 100, @FIRST@ % 100, 1), make_date(@LAST@ // 100, @LAST@ % 100, 1) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(r)
), d AS (
    SELECT nop, status, transactionamount,
           CASE WHEN regexp_full_match(masapajak, '[0-9]{2}') AND regexp_full_match(tahunpajak, '[0-9]{4}')
                THEN make_date(CAST(tahunpajak AS INTEGER), CAST(masapajak AS INTEGER), 1) END AS month_start
    FROM debits
    WHERE nop IS NOT NULL AND status IS NOT NULL
      AND regexp_full_match(masapajak, '(0[1-9]|1[0-2])') AND regexp_full_match(tahunpajak, '[0-9]{4}')
), slotted AS (
    SELECT r.run_start, d.nop, d.status, d.transactionamount,
           CASE WHEN d.month_start = CAST(r.run_start - INTERVAL 3 MONTH AS DATE) THEN 1
                WHEN d.month_start = CAST(r.run_start - INTERVAL 2 MONTH AS DATE) THEN 2
                WHEN d.month_start = CAST(r.run_start - INTERVAL 1 MONTH AS DATE) THEN 3 END AS slot
    FROM d JOIN runs r
      ON d.month_start BETWEEN CAST(r.run_start - INTERVAL 3 MONTH AS DATE) AND CAST(r.run_start - INTERVAL 1 MONTH AS DATE)
), succ AS (
    SELECT run_start, nop, 3 AS status,
           COALESCE(SUM(transactionamount) FILTER (WHERE slot = 1), 0) AS a1,
           COALESCE(SUM(transactionamount) FILTER (WHERE slot = 2), 0) AS a2,
           COALESCE(SUM(transactionamount) FILTER (WHERE slot = 3), 0) AS a3
    FROM slotted WHERE status = 3 GROUP BY run_start, nop
), fail_rest AS (
    SELECT run_start, nop,
           COALESCE(SUM(transactionamount) FILTER (WHERE slot = 2), 0) AS a2,
           COALESCE(SUM(transactionamount) FILTER (WHERE slot = 3), 0) AS a3
    FROM slotted WHERE status <> 3 GROUP BY run_start, nop
), fail_first AS (
    SELECT run_start, nop, status, SUM(transactionamount) AS a1
    FROM slotted WHERE status <> 3 AND slot = 1 GROUP BY run_start, nop, status
), cand AS (
    SELECT run_start, nop, status, a1, a2, a3 FROM succ
    UNION ALL
    SELECT r.run_start, r.nop, 4, COALESCE(f.a1, 0), r.a2, r.a3
    FROM fail_rest r LEFT JOIN fail_first f ON f.run_start = r.run_start AND f.nop = r.nop
)
SELECT DISTINCT CAST(strftime(run_start, '%Y%m') AS INTEGER) AS run_period,
       nop AS nopd, status, CAST(a1 AS DECIMAL(28,2)) AS autodebet_1, CAST(a2 AS DECIMAL(28,2)) AS autodebet_2,
       CAST(a3 AS DECIMAL(28,2)) AS autodebet_3,
       strftime(run_start - INTERVAL 1 MONTH, '%m') AS masapajak, strftime(run_start - INTERVAL 1 MONTH, '%Y') AS tahunpajak,
       CAST(run_start AS TIMESTAMP) AS created_at, CAST(run_start AS TIMESTAMP) AS updated_at
FROM cand
WHERE a1 <> 0 AND a2 <> 0 AND a3 <> 0
