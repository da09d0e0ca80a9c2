-- Systolic pressure as text, or 'Not recorded'.
SELECT visit_id, CASE WHEN systolic_bp IS NULL THEN 'Not recorded' ELSE CAST(systolic_bp AS VARCHAR) END AS systolic_text
FROM visit_vitals
