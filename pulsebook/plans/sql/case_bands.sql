-- Each invoice's balance and risk band.
SELECT invoice_id, total_amount - paid_amount AS balance,
       CASE WHEN total_amount - paid_amount > 200 THEN 'HIGH_OUTSTANDING'
            WHEN total_amount - paid_amount BETWEEN 1 AND 200 THEN 'MEDIUM_OUTSTANDING'
            ELSE 'LOW_OR_NONE' END AS outstanding_band
FROM invoice
