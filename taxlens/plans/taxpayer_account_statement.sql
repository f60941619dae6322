-- Running tax account per taxpayer and month.
WITH owned AS (
    SELECT DISTINCT npwpd, nopd FROM outlets WHERE npwpd IS NOT NULL
), entries AS (
    SELECT nopd, period, sum_pajak AS due, NULL AS paid FROM (SELECT DISTINCT * FROM outlet_summary)
    UNION ALL
    SELECT nopd, CAST(strftime(paid_at, '%Y%m') AS INTEGER), NULL, setoran_pajak FROM (SELECT DISTINCT * FROM payments)
), months AS (
    SELECT npwpd, period, COALESCE(SUM(due), 0) AS due, COALESCE(SUM(paid), 0) AS paid
    FROM entries JOIN owned USING (nopd) GROUP BY npwpd, period
), balances AS (
    SELECT *, SUM(due - paid) OVER (PARTITION BY npwpd ORDER BY period) AS closing FROM months
)
SELECT npwpd, period, closing - due + paid AS opening, due, paid, closing FROM balances
