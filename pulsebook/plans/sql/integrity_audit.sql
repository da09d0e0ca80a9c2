-- Every violation of every declared rule, plus unreadable birth dates.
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
UNION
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
UNION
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
UNION
SELECT 'department' AS table_name, 'unique:dept_code' AS rule, coalesce(CAST(department_id AS VARCHAR), '') AS row_key FROM department
WHERE lower(dept_code) IN (SELECT lower(dept_code) FROM department WHERE dept_code IS NOT NULL GROUP BY lower(dept_code) HAVING count(*) > 1)
UNION
SELECT 'department' AS table_name, 'unique:name' AS rule, coalesce(CAST(department_id AS VARCHAR), '') AS row_key FROM department
WHERE lower(name) IN (SELECT lower(name) FROM department WHERE name IS NOT NULL GROUP BY lower(name) HAVING count(*) > 1)
UNION
SELECT 'provider' AS table_name, 'unique:npi' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider
WHERE lower(npi) IN (SELECT lower(npi) FROM provider WHERE npi IS NOT NULL GROUP BY lower(npi) HAVING count(*) > 1)
UNION
SELECT 'patient' AS table_name, 'unique:mrn' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient
WHERE lower(mrn) IN (SELECT lower(mrn) FROM patient WHERE mrn IS NOT NULL GROUP BY lower(mrn) HAVING count(*) > 1)
UNION
SELECT 'diagnosis' AS table_name, 'unique:icd10_code' AS rule, coalesce(CAST(diagnosis_id AS VARCHAR), '') AS row_key FROM diagnosis
WHERE lower(icd10_code) IN (SELECT lower(icd10_code) FROM diagnosis WHERE icd10_code IS NOT NULL GROUP BY lower(icd10_code) HAVING count(*) > 1)
UNION
SELECT 'procedure_master' AS table_name, 'unique:proc_code' AS rule, coalesce(CAST(procedure_id AS VARCHAR), '') AS row_key FROM procedure_master
WHERE lower(proc_code) IN (SELECT lower(proc_code) FROM procedure_master WHERE proc_code IS NOT NULL GROUP BY lower(proc_code) HAVING count(*) > 1)
UNION
SELECT 'invoice' AS table_name, 'unique:visit_id' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice
WHERE visit_id IN (SELECT visit_id FROM invoice WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1)
UNION
SELECT 'insurance_coverage' AS table_name, 'foreign_key:patient_id' AS rule, concat_ws('|', coalesce(CAST(patient_id AS VARCHAR), ''), coalesce(CAST(plan_id AS VARCHAR), ''), coalesce(CAST(member_id AS VARCHAR), ''), coalesce(CAST(start_date AS VARCHAR), '')) AS row_key FROM insurance_coverage WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL)
UNION
SELECT 'clinical_visit' AS table_name, 'foreign_key:patient_id' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL)
UNION
SELECT 'clinical_visit' AS table_name, 'foreign_key:provider_id' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM provider WHERE provider_id IS NOT NULL)
UNION
SELECT 'clinical_visit' AS table_name, 'foreign_key:department_id' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM department WHERE department_id IS NOT NULL)
UNION
SELECT 'visit_vitals' AS table_name, 'foreign_key:visit_id' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM visit_vitals WHERE visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM clinical_visit WHERE visit_id IS NOT NULL)
UNION
SELECT 'visit_diagnosis' AS table_name, 'foreign_key:visit_id' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(diagnosis_id AS VARCHAR), '')) AS row_key FROM visit_diagnosis WHERE visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM clinical_visit WHERE visit_id IS NOT NULL)
UNION
SELECT 'visit_diagnosis' AS table_name, 'foreign_key:diagnosis_id' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(diagnosis_id AS VARCHAR), '')) AS row_key FROM visit_diagnosis WHERE diagnosis_id IS NOT NULL AND diagnosis_id NOT IN (SELECT diagnosis_id FROM diagnosis WHERE diagnosis_id IS NOT NULL)
UNION
SELECT 'visit_procedure' AS table_name, 'foreign_key:visit_id' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(procedure_id AS VARCHAR), ''), coalesce(CAST(performed_at AS VARCHAR), '')) AS row_key FROM visit_procedure WHERE visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM clinical_visit WHERE visit_id IS NOT NULL)
UNION
SELECT 'visit_procedure' AS table_name, 'foreign_key:procedure_id' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(procedure_id AS VARCHAR), ''), coalesce(CAST(performed_at AS VARCHAR), '')) AS row_key FROM visit_procedure WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM procedure_master WHERE procedure_id IS NOT NULL)
UNION
SELECT 'invoice' AS table_name, 'foreign_key:visit_id' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM clinical_visit WHERE visit_id IS NOT NULL)
UNION
SELECT 'invoice_line' AS table_name, 'foreign_key:invoice_id' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoice WHERE invoice_id IS NOT NULL)
UNION
SELECT 'invoice_line' AS table_name, 'foreign_key:procedure_id' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM procedure_master WHERE procedure_id IS NOT NULL)
UNION
SELECT 'provider' AS table_name, 'ck_provider_role' AS rule, coalesce(CAST(provider_id AS VARCHAR), '') AS row_key FROM provider WHERE role IS NOT NULL AND upper(role) NOT IN ('CARDIOLOGIST', 'NURSE', 'TECH', 'ADMIN')
UNION
SELECT 'patient' AS table_name, 'ck_patient_sex' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE sex IS NOT NULL AND upper(sex) NOT IN ('M', 'F', 'O')
UNION
SELECT 'clinical_visit' AS table_name, 'ck_visit_type' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE visit_type IS NOT NULL AND upper(visit_type) NOT IN ('OUTPATIENT', 'EMERGENCY', 'TELEHEALTH')
UNION
SELECT 'clinical_visit' AS table_name, 'ck_visit_status' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE visit_status IS NOT NULL AND upper(visit_status) NOT IN ('BOOKED', 'CANCELLED', 'NO_SHOW', 'IN_PROGRESS', 'COMPLETED')
UNION
SELECT 'visit_diagnosis' AS table_name, 'ck_diagnosis_role' AS rule, concat_ws('|', coalesce(CAST(visit_id AS VARCHAR), ''), coalesce(CAST(diagnosis_id AS VARCHAR), '')) AS row_key FROM visit_diagnosis WHERE diagnosis_role IS NOT NULL AND upper(diagnosis_role) NOT IN ('PRIMARY', 'SECONDARY', 'RULE_OUT')
UNION
SELECT 'procedure_master' AS table_name, 'ck_proc_category' AS rule, coalesce(CAST(procedure_id AS VARCHAR), '') AS row_key FROM procedure_master WHERE category IS NOT NULL AND upper(category) NOT IN ('CONSULT', 'ECG', 'ECHO', 'STRESS_TEST', 'HOLTER', 'OTHER')
UNION
SELECT 'invoice' AS table_name, 'ck_invoice_status' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE invoice_status IS NOT NULL AND upper(invoice_status) NOT IN ('OPEN', 'PARTIALLY_PAID', 'PAID', 'VOID')
UNION
SELECT 'invoice' AS table_name, 'ck_payment_method' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE payment_method IS NOT NULL AND upper(payment_method) NOT IN ('CASH', 'CARD', 'BANK_TRANSFER', 'ONLINE')
UNION
SELECT 'invoice' AS table_name, 'ck_payer_type' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE payer_type IS NOT NULL AND upper(payer_type) NOT IN ('PATIENT', 'INSURER')
UNION
SELECT 'invoice_line' AS table_name, 'ck_line_type' AS rule, coalesce(CAST(invoice_line_id AS VARCHAR), '') AS row_key FROM invoice_line WHERE line_type IS NOT NULL AND upper(line_type) NOT IN ('PROCEDURE', 'OTHER')
UNION
SELECT 'department' AS table_name, 'ck_dept_code' AS rule, coalesce(CAST(department_id AS VARCHAR), '') AS row_key FROM department WHERE dept_code IS NOT NULL AND NOT starts_with(lower(dept_code), 'bhc-')
UNION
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
UNION
SELECT 'insurance_coverage' AS table_name, 'ck_coverage_dates' AS rule, concat_ws('|', coalesce(CAST(patient_id AS VARCHAR), ''), coalesce(CAST(plan_id AS VARCHAR), ''), coalesce(CAST(member_id AS VARCHAR), ''), coalesce(CAST(start_date AS VARCHAR), '')) AS row_key FROM insurance_coverage WHERE end_date < start_date
UNION
SELECT 'clinical_visit' AS table_name, 'ck_visit_time' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE visit_end < visit_start
UNION
SELECT 'clinical_visit' AS table_name, 'ck_scheduled_time' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE NOT ((scheduled_start IS NULL AND scheduled_end IS NULL) OR coalesce(scheduled_end > scheduled_start, false))
UNION
SELECT 'visit_vitals' AS table_name, 'ck_bp' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM visit_vitals WHERE NOT (systolic_bp IS NULL AND diastolic_bp IS NULL) AND (systolic_bp BETWEEN 60 AND 260 AND diastolic_bp BETWEEN 30 AND 160 AND systolic_bp > diastolic_bp) IS FALSE
UNION
SELECT 'invoice' AS table_name, 'ck_invoice_paid' AS rule, coalesce(CAST(invoice_id AS VARCHAR), '') AS row_key FROM invoice WHERE paid_amount IS NOT NULL AND total_amount IS NOT NULL AND NOT (paid_amount >= 0 AND paid_amount <= total_amount)
UNION
SELECT 'patient' AS table_name, 'conform:date_of_birth' AS rule, coalesce(CAST(patient_id AS VARCHAR), '') AS row_key FROM patient WHERE date_of_birth IS NOT NULL AND NOT coalesce(regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_of_birth, '%Y-%m-%d') IS NOT NULL, false)
