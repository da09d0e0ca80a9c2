-- Distinct patients and visits per department id.
SELECT department_id, count(DISTINCT patient_id) AS patients, count(DISTINCT visit_id) AS visits
FROM clinical_visit GROUP BY department_id
