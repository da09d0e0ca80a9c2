-- Visit rows per patient id, 0 without visits.
SELECT p.patient_id, count(v.visit_id) AS visits
FROM (SELECT DISTINCT patient_id FROM patient) p LEFT JOIN clinical_visit v ON v.patient_id = p.patient_id GROUP BY p.patient_id
