-- Visits followed by another visit of the same patient within 30 days.
WITH v AS (SELECT DISTINCT visit_id, patient_id, visit_start FROM clinical_visit),
nxt AS (
  SELECT a.visit_id, a.patient_id, a.visit_start, min(b.visit_start) AS next_start
  FROM v a JOIN v b ON a.patient_id = b.patient_id AND b.visit_start > a.visit_start
  GROUP BY 1, 2, 3
)
SELECT n.visit_id, n.patient_id, n.visit_start,
       (SELECT min(visit_id) FROM v WHERE v.patient_id = n.patient_id AND v.visit_start = n.next_start)
         AS next_visit_id,
       date_diff('microsecond', n.visit_start, n.next_start) / 86400000000.0 AS days_to_return
FROM nxt n
WHERE date_diff('microsecond', n.visit_start, n.next_start) <= 30 * 86400000000
