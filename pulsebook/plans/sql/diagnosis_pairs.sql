-- Number of visits recording each pair of different diagnoses.
WITH vd AS (SELECT DISTINCT visit_id, diagnosis_id FROM visit_diagnosis)
SELECT a.diagnosis_id AS diagnosis_a, b.diagnosis_id AS diagnosis_b, count(DISTINCT a.visit_id) AS visits
FROM vd a JOIN vd b ON a.visit_id = b.visit_id AND a.diagnosis_id < b.diagnosis_id
GROUP BY 1, 2
