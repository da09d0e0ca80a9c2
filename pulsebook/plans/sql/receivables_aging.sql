-- Outstanding balances of current invoice versions per department and age bucket on 2026-01-01.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id
              ORDER BY paid_amount DESC, paid_at DESC NULLS LAST, issued_at DESC,
                       total_amount ASC, visit_id ASC) AS rn
    FROM invoice) WHERE rn = 1
), open AS (
  SELECT *, date_diff('day', CAST(issued_at AS DATE), DATE '2026-01-01') AS age
  FROM cur WHERE total_amount - paid_amount > 0 AND CAST(issued_at AS DATE) <= DATE '2026-01-01'
), d AS (SELECT DISTINCT visit_id, department_id FROM clinical_visit)
SELECT d.department_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+' END
         AS aging_bucket,
       count(DISTINCT o.invoice_id) AS invoices,
       sum(o.total_amount - o.paid_amount) AS outstanding
FROM open o LEFT JOIN d ON d.visit_id = o.visit_id
GROUP BY 1, 2
