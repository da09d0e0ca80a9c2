-- Patients of each first-visit-month cohort with a visit n calendar months later.
WITH f AS (SELECT patient_id, min(visit_start) AS first_start FROM clinical_visit GROUP BY patient_id)
SELECT strftime(f.first_start, '%Y-%m') AS cohort_month,
       CAST((year(v.visit_start) * 12 + month(v.visit_start)) - (year(f.first_start) * 12 + month(f.first_start))
            AS INTEGER) AS months_since,
       count(DISTINCT v.patient_id) AS patients
FROM clinical_visit v JOIN f ON f.patient_id = v.patient_id
GROUP BY 1, 2
