SELECT DISTINCT visit_id, provider_id, department_id, visit_start
FROM clinical_visit v
WHERE NOT EXISTS (
    SELECT 1 FROM staff_assignment s
    WHERE s.provider_id = v.provider_id AND s.department_id = v.department_id
      AND CAST(v.visit_start AS DATE) BETWEEN s.start_date AND coalesce(s.end_date, DATE '9999-12-31'))
