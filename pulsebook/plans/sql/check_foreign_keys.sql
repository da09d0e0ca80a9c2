-- Child rows whose non-NULL reference matches no parent key.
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
