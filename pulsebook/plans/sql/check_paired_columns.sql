-- Half-filled or jointly invalid schedules and blood-pressure pairs.
SELECT 'clinical_visit' AS table_name, 'ck_scheduled_time' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM clinical_visit WHERE NOT ((scheduled_start IS NULL AND scheduled_end IS NULL) OR coalesce(scheduled_end > scheduled_start, false))
UNION
SELECT 'visit_vitals' AS table_name, 'ck_bp' AS rule, coalesce(CAST(visit_id AS VARCHAR), '') AS row_key FROM visit_vitals WHERE NOT (systolic_bp IS NULL AND diastolic_bp IS NULL) AND (systolic_bp BETWEEN 60 AND 260 AND diastolic_bp BETWEEN 30 AND 160 AND systolic_bp > diastolic_bp) IS FALSE
