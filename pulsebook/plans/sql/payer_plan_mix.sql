WITH current_invoice AS (
    SELECT * FROM invoice
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY paid_amount DESC, paid_at DESC NULLS LAST,
                               issued_at DESC, total_amount, visit_id) = 1
), seen AS (
    SELECT DISTINCT visit_id, patient_id, visit_start FROM clinical_visit
), covered AS (
    SELECT s.*, c.plan_id
    FROM seen s LEFT JOIN insurance_coverage c
      ON c.patient_id = s.patient_id AND c.start_date <= CAST(s.visit_start AS DATE)
     AND (c.end_date IS NULL OR c.end_date >= CAST(s.visit_start AS DATE))
    QUALIFY row_number() OVER (PARTITION BY s.visit_id, s.patient_id, s.visit_start
                               ORDER BY c.is_primary DESC, c.start_date DESC, c.plan_id) = 1
), plans AS (
    SELECT DISTINCT plan_id, upper(trim(payer_name)) AS payer_name, upper(trim(plan_type)) AS plan_type FROM insurance_plan
)
SELECT strftime(visit_start, '%Y-%m') AS billing_month, payer_name, plan_type, count(DISTINCT invoice_id) AS total_invoices,
       sum(total_amount) AS total_billed_amount, sum(paid_amount) AS total_paid_amount
FROM current_invoice JOIN covered USING (visit_id) LEFT JOIN plans USING (plan_id)
GROUP BY ALL
