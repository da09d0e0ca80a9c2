-- Age in completed years on 2026-01-01 of every patient row, oldest first.
WITH b AS (
  SELECT patient_id, mrn,
         CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date_of_birth, '%Y-%m-%d')::DATE END AS dob
  FROM patient
)
SELECT patient_id, mrn,
       CAST(2026 - year(dob) - CASE WHEN 101 < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END AS INTEGER)
         AS age_years
FROM b
ORDER BY age_years DESC NULLS LAST
