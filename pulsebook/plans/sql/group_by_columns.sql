-- Invoice rows per status and payer type.
SELECT invoice_status, payer_type, count(*) AS invoices FROM invoice GROUP BY invoice_status, payer_type
