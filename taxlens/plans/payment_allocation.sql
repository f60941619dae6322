WITH dues AS (
    SELECT nopd, period, sum(sum_pajak) AS due FROM (SELECT DISTINCT * FROM outlet_summary)
    WHERE nopd IS NOT NULL GROUP BY ALL HAVING sum(sum_pajak) > 0
), months AS (
    SELECT nopd, period, due, sum(due) OVER (PARTITION BY nopd ORDER BY period) AS hi FROM dues
), once AS (
    SELECT DISTINCT payment_id, nopd, setoran_pajak AS amount, paid_at FROM payments WHERE nopd IS NOT NULL AND setoran_pajak > 0
), paid AS (
    SELECT *, sum(amount) OVER (PARTITION BY nopd ORDER BY paid_at, payment_id) AS hi FROM once
), parts AS (
    SELECT m.nopd, m.period, p.payment_id, p.paid_at, least(m.hi, p.hi) - greatest(m.hi - m.due, p.hi - p.amount) AS amount
    FROM months m JOIN paid p ON m.nopd = p.nopd AND m.hi - m.due < p.hi AND p.hi - p.amount < m.hi
    UNION ALL
    SELECT nopd, period, NULL, NULL, least(due, hi - got)
    FROM (SELECT m.*, COALESCE((SELECT max(p.hi) FROM paid p WHERE p.nopd = m.nopd), 0) AS got FROM months m) WHERE hi > got
    UNION ALL
    SELECT nopd, NULL, payment_id, paid_at, least(amount, hi - owed)
    FROM (SELECT p.*, COALESCE((SELECT max(m.hi) FROM months m WHERE m.nopd = p.nopd), 0) AS owed FROM paid p) WHERE hi > owed
)
SELECT nopd, period, payment_id, paid_at, amount,
       CASE WHEN paid_at IS NOT NULL AND period % 100 BETWEEN 1 AND 12
            THEN greatest(0, date_diff('day', CAST(make_date(period // 100, period % 100, 1) + INTERVAL 1 MONTH AS DATE), CAST(paid_at AS DATE))) END AS days_late
FROM parts
