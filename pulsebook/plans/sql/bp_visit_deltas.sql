-- Change of each reading from the patient's previous reading.
WITH r AS (
  SELECT DISTINCT v.patient_id, v.visit_id, v.visit_start, vt.systolic_bp, vt.diastolic_bp
  FROM clinical_visit v JOIN visit_vitals vt ON vt.visit_id = v.visit_id
)
SELECT *,
  CAST(systolic_bp AS INTEGER) - CAST(lag(systolic_bp) OVER w AS INTEGER) AS delta_systolic,
  CAST(diastolic_bp AS INTEGER) - CAST(lag(diastolic_bp) OVER w AS INTEGER) AS delta_diastolic
FROM r
WINDOW w AS (PARTITION BY patient_id ORDER BY visit_start ASC NULLS FIRST, visit_id ASC NULLS FIRST,
             systolic_bp ASC NULLS FIRST, diastolic_bp ASC NULLS FIRST)
