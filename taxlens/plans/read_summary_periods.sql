-- Summary rows of the open month and the two months before it, tagged with their offset.
WITH run AS (SELECT date_trunc('month', TIMESTAMP '@AS_OF@') AS m)
SELECT s.*, CAST(CASE s.period WHEN CAST(strftime(m, '%Y%m') AS INTEGER) THEN 0
                               WHEN CAST(strftime(m - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) THEN 1
                               ELSE 2 END AS INTEGER) AS slot
FROM outlet_summary s, run
WHERE s.period IN (CAST(strftime(m, '%Y%m') AS INTEGER), CAST(strftime(m - INTERVAL 1 MONTH, '%Y%m') AS INTEGER),
                   CAST(strftime(m - INTERVAL 2 MONTH, '%Y%m') AS INTEGER))
