-- Patients whose balance exceeds 100.
SELECT v.patient_id, sum(i.total_amount - i.paid_amount) AS total_outstanding
FROM invoice i JOIN clinical_visit v ON v.visit_id = i.visit_id GROUP BY v.patient_id
HAVING total_outstanding > 100
