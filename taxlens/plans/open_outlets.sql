-- Outlet rows whose name is known and, upper-cased, lacks the closed marker.
SELECT nopd, npwpd, nama_objek_usaha, alamat, kode_sudin, kode_jenis_usaha, status_live
FROM outlets
WHERE nama_objek_usaha IS NOT NULL AND upper(nama_objek_usaha) NOT LIKE '%TUTUP%'
