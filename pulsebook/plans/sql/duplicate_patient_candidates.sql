-- Registrations sharing trimmed, lower-cased names and birth-date text under different ids.
WITH k AS (
  SELECT DISTINCT patient_id, lower(trim(first_name)) AS f, lower(trim(last_name)) AS l, date_of_birth AS b
  FROM patient
  WHERE patient_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND date_of_birth IS NOT NULL
), g AS (
  SELECT f, l, b, min(patient_id) AS candidate_group, count(DISTINCT patient_id) AS group_size
  FROM k GROUP BY f, l, b HAVING count(DISTINCT patient_id) >= 2
)
SELECT DISTINCT k.patient_id, g.candidate_group, g.group_size FROM k JOIN g USING (f, l, b)
