-- Age on 2026-01-01 of patient 1: NULL if unknown, no row gives an age, or rows disagree.
WITH b AS (
  SELECT CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date_of_birth, '%Y-%m-%d')::DATE END AS dob
  FROM patient WHERE patient_id = 1
), a AS (
  SELECT 2026 - year(dob) - CASE WHEN 101 < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END AS age FROM b
)
SELECT CAST(CASE WHEN min(age) = max(age) THEN min(age) END AS INTEGER) AS patient_age FROM a
