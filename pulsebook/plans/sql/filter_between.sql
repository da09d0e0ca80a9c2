-- Readings inside the plausible ranges, bounds included.
SELECT * FROM visit_vitals WHERE systolic_bp BETWEEN 60 AND 260 AND heart_rate_bpm BETWEEN 20 AND 250
