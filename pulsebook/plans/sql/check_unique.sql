-- Rows sharing an alternate unique value (text ignoring case) with another row.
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
