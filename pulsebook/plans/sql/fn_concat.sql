-- Full names, NULL when a part is NULL.
SELECT patient_id, first_name || ' ' || last_name AS patient_name FROM patient
