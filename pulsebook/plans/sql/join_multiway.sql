-- Patient, visit and diagnosis code through the bridge table.
SELECT p.patient_id, p.mrn, v.visit_id, d.icd10_code
FROM patient p JOIN clinical_visit v ON v.patient_id = p.patient_id
JOIN visit_diagnosis vd ON vd.visit_id = v.visit_id JOIN diagnosis d ON d.diagnosis_id = vd.diagnosis_id
