-- Invoices paid below zero or above their total.
SELECT 'invoice' AS table_name, 'ck_invoice_paid' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE paid_amount IS NOT NULL AND total_amount IS NOT NULL AND NOT (paid_amount >= 0 AND paid_amount <= total_amount)
