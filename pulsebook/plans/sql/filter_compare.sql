-- Invoices needing follow-up.
SELECT * FROM invoice
WHERE (total_amount > 100 AND paid_amount <= 0) OR (total_amount >= 1000 AND paid_amount < total_amount)
   OR upper(trim(invoice_status)) = 'OPEN'
