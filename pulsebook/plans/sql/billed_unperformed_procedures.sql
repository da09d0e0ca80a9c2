-- Invoice lines billing a procedure that the invoice's visit never had performed.
WITH inv AS (SELECT DISTINCT invoice_id, visit_id FROM invoice)
SELECT DISTINCT l.invoice_line_id, l.invoice_id, i.visit_id, l.procedure_id, l.quantity, l.unit_price
FROM invoice_line l JOIN inv i ON i.invoice_id = l.invoice_id
WHERE l.procedure_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM visit_procedure vp WHERE vp.visit_id = i.visit_id AND vp.procedure_id = l.procedure_id)
