-- Least-squares slope of systolic pressure over time per patient, in mmHg per year.
WITH p AS (
  SELECT DISTINCT v.patient_id, v.visit_id, v.visit_start, vt.systolic_bp
  FROM clinical_visit v JOIN visit_vitals vt ON vt.visit_id = v.visit_id
  WHERE vt.systolic_bp IS NOT NULL
), xy AS (
  SELECT patient_id, epoch_us(visit_start) / 86400000000.0 AS x, CAST(systolic_bp AS DOUBLE) AS y FROM p
)
SELECT patient_id, count(*) AS readings, regr_slope(y, x) * 365.25 AS slope_per_year, avg(y) AS mean_systolic
FROM xy GROUP BY patient_id
HAVING count(*) >= 2 AND count(DISTINCT x) >= 2
