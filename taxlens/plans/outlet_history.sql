-- Stretches of unchanged outlet attributes with the times they were valid.
WITH versions AS (
    SELECT DISTINCT ON (nopd, changed_at) nopd, changed_at,
           {'a': npwpd, 'b': nama_objek_usaha, 'c': alamat, 'd': kode_sudin, 'e': kode_jenis_usaha, 'f': status_live} AS v
    FROM outlet_changes ORDER BY nopd, changed_at, change_id DESC
), compared AS (
    SELECT *, lag(v) OVER (PARTITION BY nopd ORDER BY changed_at) AS before FROM versions
)
SELECT nopd, v.a, v.b, v.c, v.d, v.e, v.f, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY nopd ORDER BY changed_at) AS valid_to
FROM compared WHERE before IS NULL OR v IS DISTINCT FROM before
