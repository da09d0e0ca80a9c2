-- Distinct patients and visits per diagnosis and visit month.
WITH g AS (
  SELECT vd.diagnosis_id, strftime(v.visit_start, '%Y-%m') AS visit_month,
         count(DISTINCT v.patient_id) AS patients, count(DISTINCT v.visit_id) AS visits
  FROM visit_diagnosis vd JOIN clinical_visit v ON v.visit_id = vd.visit_id
  GROUP BY 1, 2
)
SELECT g.diagnosis_id, g.visit_month, d.icd10_code, g.patients, g.visits
FROM g LEFT JOIN diagnosis d ON d.diagnosis_id = g.diagnosis_id
