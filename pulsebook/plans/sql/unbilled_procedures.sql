-- Procedures performed on invoiced visits that no invoice line of the visit bills.
WITH inv AS (SELECT DISTINCT invoice_id, visit_id FROM invoice),
billed AS (SELECT DISTINCT i.visit_id, l.procedure_id FROM invoice_line l JOIN inv i ON i.invoice_id = l.invoice_id
           WHERE l.procedure_id IS NOT NULL)
SELECT DISTINCT vp.visit_id, vp.procedure_id, vp.performed_at, vp.quantity, vp.unit_price
FROM visit_procedure vp
WHERE vp.visit_id IN (SELECT visit_id FROM inv)
  AND NOT EXISTS (SELECT 1 FROM billed b WHERE b.visit_id = vp.visit_id AND b.procedure_id = vp.procedure_id)
