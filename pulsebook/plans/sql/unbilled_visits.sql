-- Completed visits that no invoice bills.
SELECT DISTINCT v.visit_id, v.patient_id, v.department_id, v.visit_start
FROM clinical_visit v
WHERE upper(trim(v.visit_status)) = 'COMPLETED'
  AND NOT EXISTS (SELECT 1 FROM invoice i WHERE i.visit_id = v.visit_id)
