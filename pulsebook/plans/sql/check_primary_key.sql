-- Rows whose declared key (text ignoring case) is held by two or more rows.
SELECT 'department' AS table_name, 'primary_key' AS rule, coalesce(CAST(department_id AS VARCHAR), '') AS row_key FROM department
WHERE department_id IS NOT NULL AND (department_id) IN (SELECT (department_id) FROM department WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1)
UNION
SELECT 'provider' AS table_name, 'primary_key' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider
WHERE provider_id IS NOT NULL AND (provider_id) IN (SELECT (provider_id) FROM provider WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) > 1)
UNION
SELECT 'patient' AS table_name, 'primary_key' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient
WHERE patient_id IS NOT NULL AND (patient_id) IN (SELECT (patient_id) FROM patient WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)
UNION
SELECT 'insurance_coverage' AS table_name, 'primary_key' AS rule, concat_ws('|', coalesce(CAST(patient_id AS VARCHAR), ''), coalesce(CAST(plan_id AS VARCHAR), ''), coalesce(CAST(member_id AS VARCHAR), ''), coalesce(CAST(start_date AS VARCHAR), '')) AS row_key FROM insurance_coverage
WHERE patient_id IS NOT NULL AND plan_id IS NOT NULL AND member_id IS NOT NULL AND start_date IS NOT NULL AND (patient_id, plan_id, lower(member_id), start_date) IN (SELECT (patient_id, plan_id, lower(member_id), start_date) FROM insurance_coverage WHERE patient_id IS NOT NULL AND plan_id IS NOT NULL AND member_id IS NOT NULL AND start_date IS NOT NULL GROUP BY patient_id, plan_id, lower(member_id), start_date HAVING count(*) > 1)
UNION
SELECT 'clinical_visit' AS table_name, 'primary_key' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit
WHERE visit_id IS NOT NULL AND (visit_id) IN (SELECT (visit_id) FROM clinical_visit WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1)
UNION
SELECT 'visit_vitals' AS table_name, 'primary_key' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM visit_vitals
WHERE visit_id IS NOT NULL AND (visit_id) IN (SELECT (visit_id) FROM visit_vitals WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1)
UNION
SELECT 'diagnosis' AS table_name, 'primary_key' AS rule, coalesce(CAST(diagnosis_id AS VARCHAR), '') AS row_key FROM diagnosis
WHERE diagnosis_id IS NOT NULL AND (diagnosis_id) IN (SELECT (diagnosis_id) FROM diagnosis WHERE diagnosis_id IS NOT NULL GROUP BY diagnosis_id HAVING count(*) > 1)
UNION
SELECT 'visit_diagnosis' AS table_name, 'primary_key' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(diagnosis_id AS VARCHAR), '')) AS row_key FROM visit_diagnosis
WHERE visit_id IS NOT NULL AND diagnosis_id IS NOT NULL AND (visit_id, diagnosis_id) IN (SELECT (visit_id, diagnosis_id) FROM visit_diagnosis WHERE visit_id IS NOT NULL AND diagnosis_id IS NOT NULL GROUP BY visit_id, diagnosis_id HAVING count(*) > 1)
UNION
SELECT 'procedure_master' AS table_name, 'primary_key' AS rule, coalesce(CAST(procedure_id AS VARCHAR), '') AS row_key FROM procedure_master
WHERE procedure_id IS NOT NULL AND (procedure_id) IN (SELECT (procedure_id) FROM procedure_master WHERE procedure_id IS NOT NULL GROUP BY procedure_id HAVING count(*) > 1)
UNION
SELECT 'visit_procedure' AS table_name, 'primary_key' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(procedure_id AS VARCHAR), ''), coalesce(CAST(performed_at AS VARCHAR), '')) AS row_key FROM visit_procedure
WHERE visit_id IS NOT NULL AND procedure_id IS NOT NULL AND performed_at IS NOT NULL AND (visit_id, procedure_id, performed_at) IN (SELECT (visit_id, procedure_id, performed_at) FROM visit_procedure WHERE visit_id IS NOT NULL AND procedure_id IS NOT NULL AND performed_at IS NOT NULL GROUP BY visit_id, procedure_id, performed_at HAVING count(*) > 1)
UNION
SELECT 'invoice' AS table_name, 'primary_key' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice
WHERE invoice_id IS NOT NULL AND (invoice_id) IN (SELECT (invoice_id) FROM invoice WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1)
UNION
SELECT 'invoice_line' AS table_name, 'primary_key' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line
WHERE invoice_line_id IS NOT NULL AND (invoice_line_id) IN (SELECT (invoice_line_id) FROM invoice_line WHERE invoice_line_id IS NOT NULL GROUP BY invoice_line_id HAVING count(*) > 1)
