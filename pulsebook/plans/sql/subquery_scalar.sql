-- Patients with more visit rows than the average patient.
SELECT patient_id, count(*) AS visit_rows FROM clinical_visit GROUP BY patient_id
HAVING count(*) > (SELECT count(*) / count(DISTINCT patient_id) FROM clinical_visit)
