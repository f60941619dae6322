WITH declared AS (
    SELECT nopd, period, sum(sum_omset) AS declared FROM (SELECT DISTINCT * FROM outlet_summary)
    WHERE nopd IS NOT NULL AND period % 100 BETWEEN 1 AND 12 GROUP BY ALL
), measured AS (
    SELECT nopd, year(active_at) * 100 + month(active_at) AS period, sum(omset) AS measured
    FROM (SELECT DISTINCT update_id, nopd, active_at, omset FROM device_updates) GROUP BY ALL
), months AS (
    SELECT nopd, period, ln(CAST(declared AS DOUBLE) / CAST(measured AS DOUBLE)) AS r
    FROM declared JOIN measured USING (nopd, period)
    WHERE declared > 0 AND measured > 0 AND period < year(TIMESTAMP '@AS_OF@') * 100 + month(TIMESTAMP '@AS_OF@')
), cuts AS (
    SELECT c.nopd, c.period AS shift_from,
           exp(avg(m.r) FILTER (m.period < c.period)) AS ratio_before, exp(avg(m.r) FILTER (m.period >= c.period)) AS ratio_after,
           count(*) AS months, max(m.r) - min(m.r) AS spread,
           var_pop(m.r) FILTER (m.period < c.period) * count(*) FILTER (m.period < c.period)
               + var_pop(m.r) FILTER (m.period >= c.period) * count(*) FILTER (m.period >= c.period) AS left_over
    FROM months c JOIN months m USING (nopd) GROUP BY ALL
    HAVING count(*) FILTER (m.period < c.period) >= 2 AND count(*) FILTER (m.period >= c.period) >= 2
)
SELECT nopd, shift_from, ratio_before, ratio_after, months FROM cuts WHERE spread > 1e-12
QUALIFY row_number() OVER (PARTITION BY nopd ORDER BY round(left_over, 12), shift_from) = 1
