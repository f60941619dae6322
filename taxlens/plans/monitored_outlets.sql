-- Open outlets at rollout stage 4, 5 or 6 with their labels.
SELECT nopd, npwpd, nama_objek_usaha, alamat, kode_sudin, kode_jenis_usaha, status_live,
       CASE kode_jenis_usaha WHEN 'R' THEN 'RESTO' WHEN 'H' THEN 'HIBURAN'
                             WHEN 'T' THEN 'HOTEL' WHEN 'P' THEN 'PARKIR' END AS jenis_usaha,
       CASE status_live WHEN 4 THEN 'TERPASANG' WHEN 5 THEN 'TERKONEKSI' WHEN 6 THEN 'AUTODEBET' END AS jenis_penarikan
FROM outlets
WHERE nama_objek_usaha IS NOT NULL AND upper(nama_objek_usaha) NOT LIKE '%TUTUP%'
  AND status_live IN (4, 5, 6)
