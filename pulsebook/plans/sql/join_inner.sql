-- Invoices with their visit's patient and department.
SELECT i.visit_id, i.invoice_id, i.total_amount, v.patient_id, v.department_id
FROM invoice i JOIN clinical_visit v ON v.visit_id = i.visit_id
