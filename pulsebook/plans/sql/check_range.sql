-- Heart rates, prices, quantities and totals outside their bounds; NULL passes.
SELECT 'visit_vitals' AS table_name, 'ck_hr' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM visit_vitals WHERE NOT (heart_rate_bpm BETWEEN 20 AND 250)
UNION
SELECT 'procedure_master' AS table_name, 'ck_proc_base_price' AS rule, coalesce(CAST(procedure_id AS VARCHAR), '') AS row_key FROM procedure_master WHERE base_price < 0
UNION
SELECT 'visit_procedure' AS table_name, 'ck_visit_proc_qty' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(procedure_id AS VARCHAR), ''), coalesce(CAST(performed_at AS VARCHAR), '')) AS row_key FROM visit_procedure WHERE quantity <= 0
UNION
SELECT 'visit_procedure' AS table_name, 'ck_visit_proc_price' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(procedure_id AS VARCHAR), ''), coalesce(CAST(performed_at AS VARCHAR), '')) AS row_key FROM visit_procedure WHERE unit_price < 0
UNION
SELECT 'invoice' AS table_name, 'ck_invoice_total' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE total_amount < 0
UNION
SELECT 'invoice_line' AS table_name, 'ck_line_qty' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line WHERE quantity <= 0
UNION
SELECT 'invoice_line' AS table_name, 'ck_line_price' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line WHERE unit_price < 0
