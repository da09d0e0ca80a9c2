-- Started visits without an end.
SELECT * FROM clinical_visit WHERE visit_end IS NULL AND visit_start IS NOT NULL
