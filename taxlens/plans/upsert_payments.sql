-- The payment table after merging every payment row by payment id.
SELECT DISTINCT payment_id, nopd, period, setoran_pajak, paid_at FROM payments
