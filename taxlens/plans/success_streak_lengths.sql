-- Current and longest runs of consecutive months with a non-zero success total.
WITH clean AS (
    SELECT DISTINCT sspd_id, nop, status, transactionamount, trx_time,
           TRY_CAST(tahunpajak AS INTEGER) * 100 + TRY_CAST(masapajak AS INTEGER) AS period,
           make_timestamp(TRY_CAST(tahunpajak AS BIGINT), TRY_CAST(masapajak AS BIGINT), 1, 0, 0, 0) + INTERVAL 1 MONTH AS closes
    FROM debits
    WHERE nop IS NOT NULL AND masapajak IS NOT NULL AND tahunpajak IS NOT NULL
      AND regexp_full_match(masapajak, '[0-9]+') AND regexp_full_match(tahunpajak, '[0-9]+')
      AND TRY_CAST(masapajak AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(tahunpajak AS INTEGER) IS NOT NULL
),
run AS (
    SELECT CAST(strftime(date_trunc('month', TIMESTAMP '@AS_OF@'), '%Y%m') AS INTEGER) AS m,
           CAST(strftime(date_trunc('month', TIMESTAMP '@AS_OF@') - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS prev
), months AS (
    SELECT nop, period, SUM(transactionamount) AS total
    FROM clean, run WHERE status = 3 AND period < run.m
    GROUP BY nop, period
    HAVING SUM(transactionamount) IS NOT NULL AND SUM(transactionamount) <> 0
), islands AS (
    SELECT nop, period, (period // 100) * 12 + period % 100 - ROW_NUMBER() OVER (PARTITION BY nop ORDER BY period) AS island
    FROM months
), runs AS (
    SELECT nop, island, COUNT(*) AS len, MAX(period) AS last_period FROM islands GROUP BY ALL
)
SELECT nop AS nopd, CAST(COALESCE(MAX(len) FILTER (WHERE last_period = run.prev), 0) AS INTEGER) AS current_streak,
       CAST(MAX(len) AS INTEGER) AS longest_streak, CAST(MAX(last_period) AS INTEGER) AS last_month
FROM runs, run
GROUP BY nop
