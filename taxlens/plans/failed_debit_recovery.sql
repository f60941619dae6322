-- Per tax month: outlets with a failed debit and those with a success at or after their first failure.
WITH clean AS (
    SELECT DISTINCT sspd_id, nop, status, trx_time,
           TRY_CAST(tahunpajak AS INTEGER) * 100 + TRY_CAST(masapajak AS INTEGER) AS period
    FROM debits
    WHERE nop IS NOT NULL AND status IS NOT NULL AND masapajak IS NOT NULL AND tahunpajak IS NOT NULL
      AND regexp_full_match(masapajak, '[0-9]+') AND regexp_full_match(tahunpajak, '[0-9]+')
      AND TRY_CAST(masapajak AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(tahunpajak AS INTEGER) IS NOT NULL
), per AS (
    SELECT nop, period, MIN(trx_time) FILTER (WHERE status <> 3) AS first_failure,
           MAX(trx_time) FILTER (WHERE status = 3) AS last_success, COUNT(*) FILTER (WHERE status <> 3) AS failures
    FROM clean GROUP BY ALL
)
SELECT CAST(period AS INTEGER) AS period, COUNT(*) AS failing_outlets, SUM(failures) AS failed_attempts,
       COUNT(*) FILTER (WHERE last_success >= first_failure) AS recovered_outlets,
       CAST(COUNT(*) FILTER (WHERE last_success >= first_failure) AS DOUBLE) / COUNT(*) AS recovery_rate
FROM per WHERE first_failure IS NOT NULL GROUP BY period
