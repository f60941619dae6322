-- Outlets an agent reports online (status 1) whose open-month activity is missing or stale.
WITH act AS (
    SELECT nopd, MAX(lastupdate_today) AS last_activity
    FROM outlet_summary
    WHERE nopd IS NOT NULL AND period = CAST(strftime(TIMESTAMP '@AS_OF@', '%Y%m') AS INTEGER)
    GROUP BY nopd
),
ag AS (
    SELECT nopd, MAX(CASE WHEN status_agent = 1 THEN 1 ELSE 0 END) AS online, MAX(last_status) AS agent_last_status
    FROM agents WHERE nopd IS NOT NULL GROUP BY nopd
)
SELECT ag.nopd, act.last_activity, ag.agent_last_status
FROM ag LEFT JOIN act ON act.nopd = ag.nopd
WHERE ag.online = 1
  AND (act.last_activity IS NULL OR act.last_activity < TIMESTAMP '@AS_OF@' - INTERVAL 2 DAY)
