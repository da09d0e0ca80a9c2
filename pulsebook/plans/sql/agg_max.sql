-- Each patient's latest visit start.
SELECT patient_id, max(visit_start) AS latest_visit FROM clinical_visit GROUP BY patient_id
