-- Attempts, amounts and late attempts per outlet, tax month and outcome.
WITH clean AS (
    SELECT DISTINCT sspd_id, nop, status, transactionamount, trx_time,
           TRY_CAST(tahunpajak AS INTEGER) * 100 + TRY_CAST(masapajak AS INTEGER) AS period,
           make_timestamp(TRY_CAST(tahunpajak AS BIGINT), TRY_CAST(masapajak AS BIGINT), 1, 0, 0, 0) + INTERVAL 1 MONTH AS closes
    FROM debits
    WHERE nop IS NOT NULL AND masapajak IS NOT NULL AND tahunpajak IS NOT NULL
      AND regexp_full_match(masapajak, '[0-9]+') AND regexp_full_match(tahunpajak, '[0-9]+')
      AND TRY_CAST(masapajak AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(tahunpajak AS INTEGER) IS NOT NULL
)
SELECT nop AS nopd, CAST(period AS INTEGER) AS period, CASE WHEN status = 3 THEN 3 ELSE 4 END AS outcome,
       COUNT(*) AS attempts, CAST(SUM(transactionamount) AS DECIMAL(28,2)) AS amount,
       COUNT(*) FILTER (WHERE trx_time >= closes) AS late_attempts
FROM clean
WHERE status IS NOT NULL
GROUP BY ALL
