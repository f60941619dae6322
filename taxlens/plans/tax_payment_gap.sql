-- Tax due against tax paid per outlet and tax month, each summary row and payment once.
WITH due AS (
    SELECT nopd, period, SUM(sum_pajak) AS tax_due
    FROM (SELECT DISTINCT * FROM outlet_summary WHERE nopd IS NOT NULL AND period IS NOT NULL)
    GROUP BY nopd, period
), paid AS (
    SELECT nopd, period, SUM(setoran_pajak) AS tax_paid, COUNT(DISTINCT payment_id) AS payments
    FROM (SELECT DISTINCT * FROM payments WHERE nopd IS NOT NULL AND period IS NOT NULL)
    GROUP BY nopd, period
)
SELECT COALESCE(due.nopd, paid.nopd) AS nopd, COALESCE(due.period, paid.period) AS period,
       CAST(COALESCE(tax_due, 0) AS DECIMAL(28,2)) AS tax_due, CAST(COALESCE(tax_paid, 0) AS DECIMAL(28,2)) AS tax_paid,
       CAST(COALESCE(tax_due, 0) - COALESCE(tax_paid, 0) AS DECIMAL(29,2)) AS gap, COALESCE(payments, 0) AS payments
FROM due FULL OUTER JOIN paid ON paid.nopd = due.nopd AND paid.period = due.period
