-- Monthly success rate with attempting and paying outlets.
WITH clean AS (
    SELECT DISTINCT sspd_id, nop, status, transactionamount, trx_time,
           TRY_CAST(tahunpajak AS INTEGER) * 100 + TRY_CAST(masapajak AS INTEGER) AS period,
           make_timestamp(TRY_CAST(tahunpajak AS BIGINT), TRY_CAST(masapajak AS BIGINT), 1, 0, 0, 0) + INTERVAL 1 MONTH AS closes
    FROM debits
    WHERE nop IS NOT NULL AND masapajak IS NOT NULL AND tahunpajak IS NOT NULL
      AND regexp_full_match(masapajak, '[0-9]+') AND regexp_full_match(tahunpajak, '[0-9]+')
      AND TRY_CAST(masapajak AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(tahunpajak AS INTEGER) IS NOT NULL
)
SELECT CAST(period AS INTEGER) AS period, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE status = 3) AS successes,
       CAST(COUNT(*) FILTER (WHERE status = 3) AS DOUBLE) / COUNT(*) AS success_rate,
       COUNT(DISTINCT nop) AS outlets, COUNT(DISTINCT nop) FILTER (WHERE status = 3) AS paying_outlets
FROM clean
WHERE status IS NOT NULL
GROUP BY period
