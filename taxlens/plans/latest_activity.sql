-- Latest open-month activity per outlet and its two-day freshness flag.
WITH act AS (
    SELECT nopd, MAX(lastupdate_today) AS last_activity
    FROM outlet_summary
    WHERE nopd IS NOT NULL AND period = CAST(strftime(TIMESTAMP '@AS_OF@', '%Y%m') AS INTEGER)
    GROUP BY nopd
)
SELECT nopd, last_activity,
       CAST(CASE WHEN last_activity >= TIMESTAMP '@AS_OF@' - INTERVAL 2 DAY THEN 1 ELSE 0 END AS INTEGER) AS fresh
FROM act
