-- Invoices whose lines (quantity x unit price) do not add up to the invoice total.
WITH lines AS (
  SELECT invoice_id, sum(quantity * unit_price) AS line_total FROM invoice_line GROUP BY invoice_id
), inv AS (SELECT DISTINCT invoice_id, total_amount FROM invoice)
SELECT i.invoice_id, i.total_amount, coalesce(l.line_total, 0) AS line_total,
       i.total_amount - coalesce(l.line_total, 0) AS difference
FROM inv i LEFT JOIN lines l ON l.invoice_id = i.invoice_id
WHERE i.total_amount <> coalesce(l.line_total, 0)
