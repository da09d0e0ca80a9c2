-- Every invoice ranked by total within its visit month.
SELECT strftime(v.visit_start, '%Y-%m') AS visit_month, i.invoice_id, i.total_amount,
       CAST(rank() OVER (PARTITION BY strftime(v.visit_start, '%Y-%m') ORDER BY i.total_amount DESC) AS INTEGER) AS bill_rank
FROM invoice i JOIN clinical_visit v ON v.visit_id = i.visit_id
