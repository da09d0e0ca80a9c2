-- Each patient's latest visit rows, ties kept.
SELECT v.patient_id, v.visit_id, v.visit_start FROM clinical_visit v
WHERE v.visit_start = (SELECT max(v2.visit_start) FROM clinical_visit v2 WHERE v2.patient_id = v.patient_id)
