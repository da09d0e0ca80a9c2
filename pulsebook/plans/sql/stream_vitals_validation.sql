-- One row per reading and failed rule (blood-pressure pair, heart rate).
SELECT visit_id, systolic_bp, diastolic_bp, heart_rate_bpm, recorded_at, 'ck_bp' AS broken_rule
FROM visit_vitals
WHERE NOT (systolic_bp IS NULL AND diastolic_bp IS NULL)
  AND (systolic_bp BETWEEN 60 AND 260 AND diastolic_bp BETWEEN 30 AND 160 AND systolic_bp > diastolic_bp) IS FALSE
UNION ALL
SELECT visit_id, systolic_bp, diastolic_bp, heart_rate_bpm, recorded_at, 'ck_hr'
FROM visit_vitals WHERE NOT (heart_rate_bpm BETWEEN 20 AND 250)
