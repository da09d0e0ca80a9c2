-- Coverage periods and visits ending before they start.
SELECT 'insurance_coverage' AS table_name, 'ck_coverage_dates' AS rule, concat_ws('|', coalesce(CAST(patient_id AS VARCHAR), ''), coalesce(CAST(plan_id AS VARCHAR), ''), coalesce(CAST(member_id AS VARCHAR), ''), coalesce(CAST(start_date AS VARCHAR), '')) AS row_key FROM insurance_coverage WHERE end_date < start_date
UNION
SELECT 'clinical_visit' AS table_name, 'ck_visit_time' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE visit_end < visit_start
