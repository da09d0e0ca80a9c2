-- Rows leaving a required column empty, one row per (table, rule, key).
SELECT 'department' AS table_name, 'not_null:department_id' AS rule, coalesce(CAST(department_id AS VARCHAR), '') AS row_key FROM department WHERE department_id IS NULL
UNION
SELECT 'department' AS table_name, 'not_null:dept_code' AS rule, coalesce(CAST(department_id AS VARCHAR), '') AS row_key FROM department WHERE dept_code IS NULL
UNION
SELECT 'department' AS table_name, 'not_null:name' AS rule, coalesce(CAST(department_id AS VARCHAR), '') AS row_key FROM department WHERE name IS NULL
UNION
SELECT 'provider' AS table_name, 'not_null:provider_id' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider WHERE provider_id IS NULL
UNION
SELECT 'provider' AS table_name, 'not_null:npi' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider WHERE npi IS NULL
UNION
SELECT 'provider' AS table_name, 'not_null:first_name' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider WHERE first_name IS NULL
UNION
SELECT 'provider' AS table_name, 'not_null:last_name' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider WHERE last_name IS NULL
UNION
SELECT 'provider' AS table_name, 'not_null:role' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider WHERE role IS NULL
UNION
SELECT 'provider' AS table_name, 'not_null:active' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider WHERE active IS NULL
UNION
SELECT 'patient' AS table_name, 'not_null:patient_id' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE patient_id IS NULL
UNION
SELECT 'patient' AS table_name, 'not_null:mrn' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE mrn IS NULL
UNION
SELECT 'patient' AS table_name, 'not_null:first_name' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE first_name IS NULL
UNION
SELECT 'patient' AS table_name, 'not_null:last_name' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE last_name IS NULL
UNION
SELECT 'patient' AS table_name, 'not_null:date_of_birth' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE date_of_birth IS NULL
UNION
SELECT 'patient' AS table_name, 'not_null:sex' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE sex IS NULL
UNION
SELECT 'patient' AS table_name, 'not_null:created_at' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE created_at IS NULL
UNION
SELECT 'insurance_coverage' AS table_name, 'not_null:patient_id' AS rule, concat_ws('|', coalesce(CAST(patient_id AS VARCHAR), ''), coalesce(CAST(plan_id AS VARCHAR), ''), coalesce(CAST(member_id AS VARCHAR), ''), coalesce(CAST(start_date AS VARCHAR), '')) AS row_key FROM insurance_coverage WHERE patient_id IS NULL
UNION
SELECT 'insurance_coverage' AS table_name, 'not_null:plan_id' AS rule, concat_ws('|', coalesce(CAST(patient_id AS VARCHAR), ''), coalesce(CAST(plan_id AS VARCHAR), ''), coalesce(CAST(member_id AS VARCHAR), ''), coalesce(CAST(start_date AS VARCHAR), '')) AS row_key FROM insurance_coverage WHERE plan_id IS NULL
UNION
SELECT 'insurance_coverage' AS table_name, 'not_null:member_id' AS rule, concat_ws('|', coalesce(CAST(patient_id AS VARCHAR), ''), coalesce(CAST(plan_id AS VARCHAR), ''), coalesce(CAST(member_id AS VARCHAR), ''), coalesce(CAST(start_date AS VARCHAR), '')) AS row_key FROM insurance_coverage WHERE member_id IS NULL
UNION
SELECT 'insurance_coverage' AS table_name, 'not_null:start_date' AS rule, concat_ws('|', coalesce(CAST(patient_id AS VARCHAR), ''), coalesce(CAST(plan_id AS VARCHAR), ''), coalesce(CAST(member_id AS VARCHAR), ''), coalesce(CAST(start_date AS VARCHAR), '')) AS row_key FROM insurance_coverage WHERE start_date IS NULL
UNION
SELECT 'insurance_coverage' AS table_name, 'not_null:is_primary' AS rule, concat_ws('|', coalesce(CAST(patient_id AS VARCHAR), ''), coalesce(CAST(plan_id AS VARCHAR), ''), coalesce(CAST(member_id AS VARCHAR), ''), coalesce(CAST(start_date AS VARCHAR), '')) AS row_key FROM insurance_coverage WHERE is_primary IS NULL
UNION
SELECT 'clinical_visit' AS table_name, 'not_null:visit_id' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE visit_id IS NULL
UNION
SELECT 'clinical_visit' AS table_name, 'not_null:patient_id' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE patient_id IS NULL
UNION
SELECT 'clinical_visit' AS table_name, 'not_null:provider_id' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE provider_id IS NULL
UNION
SELECT 'clinical_visit' AS table_name, 'not_null:department_id' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE department_id IS NULL
UNION
SELECT 'clinical_visit' AS table_name, 'not_null:visit_start' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE visit_start IS NULL
UNION
SELECT 'clinical_visit' AS table_name, 'not_null:visit_type' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE visit_type IS NULL
UNION
SELECT 'clinical_visit' AS table_name, 'not_null:visit_status' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE visit_status IS NULL
UNION
SELECT 'visit_vitals' AS table_name, 'not_null:visit_id' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM visit_vitals WHERE visit_id IS NULL
UNION
SELECT 'visit_vitals' AS table_name, 'not_null:recorded_at' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM visit_vitals WHERE recorded_at IS NULL
UNION
SELECT 'diagnosis' AS table_name, 'not_null:diagnosis_id' AS rule, coalesce(CAST(diagnosis_id AS VARCHAR), '') AS row_key FROM diagnosis WHERE diagnosis_id IS NULL
UNION
SELECT 'diagnosis' AS table_name, 'not_null:icd10_code' AS rule, coalesce(CAST(diagnosis_id AS VARCHAR), '') AS row_key FROM diagnosis WHERE icd10_code IS NULL
UNION
SELECT 'diagnosis' AS table_name, 'not_null:name' AS rule, coalesce(CAST(diagnosis_id AS VARCHAR), '') AS row_key FROM diagnosis WHERE name IS NULL
UNION
SELECT 'visit_diagnosis' AS table_name, 'not_null:visit_id' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(diagnosis_id AS VARCHAR), '')) AS row_key FROM visit_diagnosis WHERE visit_id IS NULL
UNION
SELECT 'visit_diagnosis' AS table_name, 'not_null:diagnosis_id' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(diagnosis_id AS VARCHAR), '')) AS row_key FROM visit_diagnosis WHERE diagnosis_id IS NULL
UNION
SELECT 'visit_diagnosis' AS table_name, 'not_null:diagnosis_role' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(diagnosis_id AS VARCHAR), '')) AS row_key FROM visit_diagnosis WHERE diagnosis_role IS NULL
UNION
SELECT 'visit_diagnosis' AS table_name, 'not_null:recorded_at' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(diagnosis_id AS VARCHAR), '')) AS row_key FROM visit_diagnosis WHERE recorded_at IS NULL
UNION
SELECT 'procedure_master' AS table_name, 'not_null:procedure_id' AS rule, coalesce(CAST(procedure_id AS VARCHAR), '') AS row_key FROM procedure_master WHERE procedure_id IS NULL
UNION
SELECT 'procedure_master' AS table_name, 'not_null:proc_code' AS rule, coalesce(CAST(procedure_id AS VARCHAR), '') AS row_key FROM procedure_master WHERE proc_code IS NULL
UNION
SELECT 'procedure_master' AS table_name, 'not_null:name' AS rule, coalesce(CAST(procedure_id AS VARCHAR), '') AS row_key FROM procedure_master WHERE name IS NULL
UNION
SELECT 'procedure_master' AS table_name, 'not_null:category' AS rule, coalesce(CAST(procedure_id AS VARCHAR), '') AS row_key FROM procedure_master WHERE category IS NULL
UNION
SELECT 'procedure_master' AS table_name, 'not_null:base_price' AS rule, coalesce(CAST(procedure_id AS VARCHAR), '') AS row_key FROM procedure_master WHERE base_price IS NULL
UNION
SELECT 'visit_procedure' AS table_name, 'not_null:visit_id' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(procedure_id AS VARCHAR), ''), coalesce(CAST(performed_at AS VARCHAR), '')) AS row_key FROM visit_procedure WHERE visit_id IS NULL
UNION
SELECT 'visit_procedure' AS table_name, 'not_null:procedure_id' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(procedure_id AS VARCHAR), ''), coalesce(CAST(performed_at AS VARCHAR), '')) AS row_key FROM visit_procedure WHERE procedure_id IS NULL
UNION
SELECT 'visit_procedure' AS table_name, 'not_null:performed_at' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(procedure_id AS VARCHAR), ''), coalesce(CAST(performed_at AS VARCHAR), '')) AS row_key FROM visit_procedure WHERE performed_at IS NULL
UNION
SELECT 'visit_procedure' AS table_name, 'not_null:quantity' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(procedure_id AS VARCHAR), ''), coalesce(CAST(performed_at AS VARCHAR), '')) AS row_key FROM visit_procedure WHERE quantity IS NULL
UNION
SELECT 'visit_procedure' AS table_name, 'not_null:unit_price' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(procedure_id AS VARCHAR), ''), coalesce(CAST(performed_at AS VARCHAR), '')) AS row_key FROM visit_procedure WHERE unit_price IS NULL
UNION
SELECT 'invoice' AS table_name, 'not_null:invoice_id' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE invoice_id IS NULL
UNION
SELECT 'invoice' AS table_name, 'not_null:visit_id' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE visit_id IS NULL
UNION
SELECT 'invoice' AS table_name, 'not_null:issued_at' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE issued_at IS NULL
UNION
SELECT 'invoice' AS table_name, 'not_null:invoice_status' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE invoice_status IS NULL
UNION
SELECT 'invoice' AS table_name, 'not_null:total_amount' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE total_amount IS NULL
UNION
SELECT 'invoice' AS table_name, 'not_null:paid_amount' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE paid_amount IS NULL
UNION
SELECT 'invoice_line' AS table_name, 'not_null:invoice_line_id' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line WHERE invoice_line_id IS NULL
UNION
SELECT 'invoice_line' AS table_name, 'not_null:invoice_id' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line WHERE invoice_id IS NULL
UNION
SELECT 'invoice_line' AS table_name, 'not_null:line_type' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line WHERE line_type IS NULL
UNION
SELECT 'invoice_line' AS table_name, 'not_null:description' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line WHERE description IS NULL
UNION
SELECT 'invoice_line' AS table_name, 'not_null:quantity' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line WHERE quantity IS NULL
UNION
SELECT 'invoice_line' AS table_name, 'not_null:unit_price' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line WHERE unit_price IS NULL
