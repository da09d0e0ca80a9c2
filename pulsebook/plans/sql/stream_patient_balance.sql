-- Outstanding balance per patient over the current version of each invoice.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id
              ORDER BY paid_amount DESC, paid_at DESC NULLS LAST, issued_at DESC,
                       total_amount ASC, visit_id ASC) AS rn
    FROM invoice) WHERE rn = 1
), owners AS (SELECT DISTINCT visit_id, patient_id FROM clinical_visit)
SELECT o.patient_id, count(DISTINCT c.invoice_id) AS invoices, sum(c.total_amount - c.paid_amount) AS outstanding
FROM cur c JOIN owners o ON o.visit_id = c.visit_id
GROUP BY o.patient_id
