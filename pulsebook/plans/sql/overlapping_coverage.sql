-- Patients whose distinct primary coverage periods overlap, counted as unordered pairs.
WITH p AS (
  SELECT DISTINCT * FROM insurance_coverage
  WHERE is_primary AND start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
), n AS (SELECT *, row_number() OVER () AS rid FROM p)
SELECT a.patient_id, count(*) AS overlapping_pairs
FROM n a JOIN n b ON a.patient_id = b.patient_id AND a.rid < b.rid
 AND a.start_date <= coalesce(b.end_date, DATE '9999-12-31')
 AND b.start_date <= coalesce(a.end_date, DATE '9999-12-31')
GROUP BY a.patient_id
