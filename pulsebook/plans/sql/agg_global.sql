-- Invoice rows, billed and paid money for the whole clinic.
SELECT count(*) AS invoices, sum(total_amount) AS billed, sum(paid_amount) AS paid FROM invoice
