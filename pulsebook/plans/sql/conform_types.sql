-- Birth-date text conformed to a date; text naming no real yyyy-MM-dd date is flagged.
SELECT patient_id, date_of_birth AS date_of_birth_text,
       CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(date_of_birth, '%Y-%m-%d')::DATE END AS date_of_birth,
       date_of_birth IS NULL OR (regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_strptime(date_of_birth, '%Y-%m-%d') IS NOT NULL) AS conform_ok
FROM patient
