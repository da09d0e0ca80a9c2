-- Money received per payment month, payer type and method, from current invoice versions.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id
              ORDER BY paid_amount DESC, paid_at DESC NULLS LAST, issued_at DESC,
                       total_amount ASC, visit_id ASC) AS rn
    FROM invoice) WHERE rn = 1
)
SELECT strftime(paid_at, '%Y-%m') AS paid_month, upper(trim(payer_type)) AS payer_type,
       upper(trim(payment_method)) AS payment_method,
       count(DISTINCT invoice_id) AS invoices, sum(paid_amount) AS paid_total
FROM cur WHERE paid_amount > 0 AND paid_at IS NOT NULL
GROUP BY 1, 2, 3
