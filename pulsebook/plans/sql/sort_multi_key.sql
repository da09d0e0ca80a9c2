-- Visits by department, newest first.
SELECT department_id, visit_id, visit_start FROM clinical_visit
ORDER BY department_id ASC NULLS FIRST, visit_start DESC NULLS LAST
