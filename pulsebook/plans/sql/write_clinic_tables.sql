-- Every table read back holds as many rows as delivered.
SELECT 'department' AS table_name, count(*) AS row_count FROM department
UNION ALL
SELECT 'provider' AS table_name, count(*) AS row_count FROM provider
UNION ALL
SELECT 'patient' AS table_name, count(*) AS row_count FROM patient
UNION ALL
SELECT 'insurance_coverage' AS table_name, count(*) AS row_count FROM insurance_coverage
UNION ALL
SELECT 'clinical_visit' AS table_name, count(*) AS row_count FROM clinical_visit
UNION ALL
SELECT 'visit_vitals' AS table_name, count(*) AS row_count FROM visit_vitals
UNION ALL
SELECT 'diagnosis' AS table_name, count(*) AS row_count FROM diagnosis
UNION ALL
SELECT 'visit_diagnosis' AS table_name, count(*) AS row_count FROM visit_diagnosis
UNION ALL
SELECT 'procedure_master' AS table_name, count(*) AS row_count FROM procedure_master
UNION ALL
SELECT 'visit_procedure' AS table_name, count(*) AS row_count FROM visit_procedure
UNION ALL
SELECT 'invoice' AS table_name, count(*) AS row_count FROM invoice
UNION ALL
SELECT 'invoice_line' AS table_name, count(*) AS row_count FROM invoice_line
