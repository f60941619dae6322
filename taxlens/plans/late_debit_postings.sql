-- Attempts booked on or after the first instant of the month after their tax month.
WITH clean AS (
    SELECT DISTINCT sspd_id, nop, status, transactionamount, trx_time,
           TRY_CAST(tahunpajak AS INTEGER) * 100 + TRY_CAST(masapajak AS INTEGER) AS period,
           make_timestamp(TRY_CAST(tahunpajak AS BIGINT), TRY_CAST(masapajak AS BIGINT), 1, 0, 0, 0) + INTERVAL 1 MONTH AS closes
    FROM debits
    WHERE nop IS NOT NULL AND masapajak IS NOT NULL AND tahunpajak IS NOT NULL
      AND regexp_full_match(masapajak, '[0-9]+') AND regexp_full_match(tahunpajak, '[0-9]+')
      AND TRY_CAST(masapajak AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(tahunpajak AS INTEGER) IS NOT NULL
)
SELECT sspd_id, nop AS nopd, CAST(period AS INTEGER) AS period, trx_time,
       CAST(floor((epoch(trx_time) - epoch(closes)) / 86400) AS INTEGER) AS days_late
FROM clean
WHERE trx_time >= closes
