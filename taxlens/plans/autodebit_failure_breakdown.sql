-- Failed attempts per outlet, tax month and failure code, with the code's share of the month's attempts.
WITH clean AS (
    SELECT DISTINCT sspd_id, nop, status, transactionamount, trx_time,
           TRY_CAST(tahunpajak AS INTEGER) * 100 + TRY_CAST(masapajak AS INTEGER) AS period,
           make_timestamp(TRY_CAST(tahunpajak AS BIGINT), TRY_CAST(masapajak AS BIGINT), 1, 0, 0, 0) + INTERVAL 1 MONTH AS closes
    FROM debits
    WHERE nop IS NOT NULL AND masapajak IS NOT NULL AND tahunpajak IS NOT NULL
      AND regexp_full_match(masapajak, '[0-9]+') AND regexp_full_match(tahunpajak, '[0-9]+')
      AND TRY_CAST(masapajak AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(tahunpajak AS INTEGER) IS NOT NULL
),
per AS (
    SELECT nop, period, status, COUNT(*) AS attempts, SUM(transactionamount) AS amount
    FROM clean WHERE status IS NOT NULL GROUP BY ALL
), tot AS (
    SELECT nop, period, SUM(attempts) AS total FROM per GROUP BY ALL
)
SELECT per.nop AS nopd, CAST(per.period AS INTEGER) AS period, per.status, per.attempts,
       CAST(per.amount AS DECIMAL(28,2)) AS amount, CAST(per.attempts AS DOUBLE) / tot.total AS share
FROM per JOIN tot ON tot.nop = per.nop AND tot.period = per.period
WHERE per.status <> 3
