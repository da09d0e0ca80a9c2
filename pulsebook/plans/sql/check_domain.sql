-- Values outside the declared enumerations, case ignored, spaces kept.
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
