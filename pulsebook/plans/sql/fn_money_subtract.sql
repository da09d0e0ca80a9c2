-- Each invoice's exact balance.
SELECT invoice_id, total_amount, paid_amount, total_amount - paid_amount AS balance FROM invoice
