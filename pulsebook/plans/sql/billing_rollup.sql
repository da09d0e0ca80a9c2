-- Monthly department billing with department subtotals and a grand total.
WITH j AS (
  SELECT d.name AS department_name, strftime(v.visit_start, '%Y-%m') AS billing_month,
         i.invoice_id, i.total_amount, i.paid_amount
  FROM invoice i JOIN clinical_visit v ON v.visit_id = i.visit_id
  JOIN department d ON d.department_id = v.department_id
)
SELECT 'month' AS level, department_name, billing_month, count(DISTINCT invoice_id),
       sum(total_amount), sum(paid_amount) FROM j GROUP BY department_name, billing_month
UNION ALL
SELECT 'department', department_name, NULL, count(DISTINCT invoice_id), sum(total_amount),
       sum(paid_amount) FROM j GROUP BY department_name
UNION ALL
SELECT 'total', NULL, NULL, count(DISTINCT invoice_id), sum(total_amount), sum(paid_amount) FROM j
