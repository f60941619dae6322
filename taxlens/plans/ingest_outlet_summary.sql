-- Distinct summary rows with an outlet id, flagged when their (outlet, month) has conflicting rows.
WITH d AS (SELECT DISTINCT * FROM outlet_summary WHERE nopd IS NOT NULL)
SELECT d.*, COUNT(*) OVER (PARTITION BY nopd, period) > 1 AS conflict FROM d
