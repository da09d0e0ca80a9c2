-- Text longer than its declared width, counted in characters.
SELECT 'department' AS table_name, 'length:dept_code' AS rule, coalesce(CAST(department_id AS VARCHAR), '') AS row_key FROM department WHERE length(dept_code) > 10
UNION
SELECT 'department' AS table_name, 'length:name' AS rule, coalesce(CAST(department_id AS VARCHAR), '') AS row_key FROM department WHERE length(name) > 120
UNION
SELECT 'department' AS table_name, 'length:phone' AS rule, coalesce(CAST(department_id AS VARCHAR), '') AS row_key FROM department WHERE length(phone) > 30
UNION
SELECT 'provider' AS table_name, 'length:npi' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider WHERE length(npi) > 20
UNION
SELECT 'provider' AS table_name, 'length:first_name' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider WHERE length(first_name) > 80
UNION
SELECT 'provider' AS table_name, 'length:last_name' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider WHERE length(last_name) > 80
UNION
SELECT 'provider' AS table_name, 'length:role' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider WHERE length(role) > 30
UNION
SELECT 'provider' AS table_name, 'length:phone' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider WHERE length(phone) > 30
UNION
SELECT 'provider' AS table_name, 'length:email' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider WHERE length(email) > 120
UNION
SELECT 'patient' AS table_name, 'length:mrn' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE length(mrn) > 30
UNION
SELECT 'patient' AS table_name, 'length:first_name' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE length(first_name) > 80
UNION
SELECT 'patient' AS table_name, 'length:last_name' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE length(last_name) > 80
UNION
SELECT 'patient' AS table_name, 'length:sex' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE length(sex) > 1
UNION
SELECT 'patient' AS table_name, 'length:phone' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE length(phone) > 30
UNION
SELECT 'patient' AS table_name, 'length:email' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE length(email) > 120
UNION
SELECT 'insurance_coverage' AS table_name, 'length:member_id' AS rule, concat_ws('|', coalesce(CAST(patient_id AS VARCHAR), ''), coalesce(CAST(plan_id AS VARCHAR), ''), coalesce(CAST(member_id AS VARCHAR), ''), coalesce(CAST(start_date AS VARCHAR), '')) AS row_key FROM insurance_coverage WHERE length(member_id) > 60
UNION
SELECT 'clinical_visit' AS table_name, 'length:visit_type' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE length(visit_type) > 30
UNION
SELECT 'clinical_visit' AS table_name, 'length:visit_status' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE length(visit_status) > 20
UNION
SELECT 'clinical_visit' AS table_name, 'length:chief_complaint' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE length(chief_complaint) > 200
UNION
SELECT 'diagnosis' AS table_name, 'length:icd10_code' AS rule, coalesce(CAST(diagnosis_id AS VARCHAR), '') AS row_key FROM diagnosis WHERE length(icd10_code) > 10
UNION
SELECT 'diagnosis' AS table_name, 'length:name' AS rule, coalesce(CAST(diagnosis_id AS VARCHAR), '') AS row_key FROM diagnosis WHERE length(name) > 200
UNION
SELECT 'visit_diagnosis' AS table_name, 'length:diagnosis_role' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(diagnosis_id AS VARCHAR), '')) AS row_key FROM visit_diagnosis WHERE length(diagnosis_role) > 20
UNION
SELECT 'procedure_master' AS table_name, 'length:proc_code' AS rule, coalesce(CAST(procedure_id AS VARCHAR), '') AS row_key FROM procedure_master WHERE length(proc_code) > 12
UNION
SELECT 'procedure_master' AS table_name, 'length:name' AS rule, coalesce(CAST(procedure_id AS VARCHAR), '') AS row_key FROM procedure_master WHERE length(name) > 200
UNION
SELECT 'procedure_master' AS table_name, 'length:category' AS rule, coalesce(CAST(procedure_id AS VARCHAR), '') AS row_key FROM procedure_master WHERE length(category) > 30
UNION
SELECT 'invoice' AS table_name, 'length:invoice_status' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE length(invoice_status) > 20
UNION
SELECT 'invoice' AS table_name, 'length:payment_method' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE length(payment_method) > 20
UNION
SELECT 'invoice' AS table_name, 'length:payer_type' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE length(payer_type) > 20
UNION
SELECT 'invoice_line' AS table_name, 'length:line_type' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line WHERE length(line_type) > 20
UNION
SELECT 'invoice_line' AS table_name, 'length:description' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line WHERE length(description) > 200
