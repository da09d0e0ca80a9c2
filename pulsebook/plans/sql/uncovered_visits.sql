-- Share of visits per department and month with a row not covered on the visit date.
WITH v AS (SELECT DISTINCT visit_id, patient_id, department_id, visit_start FROM clinical_visit),
f AS (
  SELECT v.*, EXISTS (SELECT 1 FROM insurance_coverage c WHERE c.patient_id = v.patient_id
                        AND c.start_date <= CAST(v.visit_start AS DATE)
                        AND (c.end_date IS NULL OR c.end_date >= CAST(v.visit_start AS DATE))) AS covered
  FROM v
)
SELECT department_id, strftime(visit_start, '%Y-%m') AS visit_month, count(DISTINCT visit_id) AS visits,
       count(DISTINCT visit_id) FILTER (WHERE NOT covered) AS uncovered,
       count(DISTINCT visit_id) FILTER (WHERE NOT covered) / count(DISTINCT visit_id) AS uncovered_share
FROM f GROUP BY 1, 2
