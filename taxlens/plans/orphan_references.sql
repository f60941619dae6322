-- Rows and values of each referring column that match no master row, and NULL rows.
WITH o AS (SELECT DISTINCT nopd AS k FROM outlets), t AS (SELECT DISTINCT npwpd AS k FROM taxpayers),
refs AS (
    SELECT 'agents.nopd' AS ref_column, nopd AS v, (nopd IN (SELECT k FROM o)) AS known FROM agents
    UNION ALL SELECT 'registry_resto.nopd', nopd, nopd IN (SELECT k FROM o) FROM registry_resto
    UNION ALL SELECT 'registry_parking.nopd', nopd, nopd IN (SELECT k FROM o) FROM registry_parking
    UNION ALL SELECT 'registry_entertainment.nopd', nopd, nopd IN (SELECT k FROM o) FROM registry_entertainment
    UNION ALL SELECT 'outlet_summary.nopd', nopd, nopd IN (SELECT k FROM o) FROM outlet_summary
    UNION ALL SELECT 'debits.nop', nop, nop IN (SELECT k FROM o) FROM debits
    UNION ALL SELECT 'adjustments.nopd', nopd, nopd IN (SELECT k FROM o) FROM adjustments
    UNION ALL SELECT 'payments.nopd', nopd, nopd IN (SELECT k FROM o) FROM payments
    UNION ALL SELECT 'outlets.npwpd', npwpd, npwpd IN (SELECT k FROM t) FROM outlets
)
SELECT ref_column, COUNT(*) FILTER (WHERE v IS NOT NULL AND NOT known) AS orphan_rows,
       COUNT(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT known) AS orphan_keys,
       COUNT(*) FILTER (WHERE v IS NULL) AS null_rows
FROM refs GROUP BY ref_column
