WITH rows AS (
    SELECT nopd, period, sum_omset, sum_pajak,
           CAST(make_date(period // 100, period % 100, 1) + INTERVAL 1 MONTH AS TIMESTAMP) AS month_end
    FROM (SELECT DISTINCT * FROM outlet_summary WHERE period % 100 BETWEEN 1 AND 12)
    WHERE nopd IN (SELECT nopd FROM outlet_changes)
), placed AS (
    SELECT r.*, COALESCE(
        (SELECT max({'t': changed_at, 'i': change_id, 'p': {'office': kode_sudin, 'stage': status_live}})
         FROM outlet_changes c WHERE c.nopd = r.nopd AND c.changed_at < r.month_end),
        (SELECT min({'t': changed_at, 'i': -change_id, 'p': {'office': kode_sudin, 'stage': status_live}})
         FROM outlet_changes c WHERE c.nopd = r.nopd)).p AS place
    FROM rows r
)
SELECT period, place.office AS kode_sudin, place.stage AS status_live, count(DISTINCT nopd) AS outlets,
       COALESCE(sum(sum_omset), 0) AS omset, COALESCE(sum(sum_pajak), 0) AS pajak
FROM placed GROUP BY ALL
