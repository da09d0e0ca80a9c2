-- Visits per department and day with the total over that day and the six before it.
WITH d AS (
  SELECT department_id, CAST(visit_start AS DATE) AS visit_date, count(DISTINCT visit_id) AS visits
  FROM clinical_visit GROUP BY 1, 2
)
SELECT a.department_id, a.visit_date, a.visits,
       (SELECT sum(b.visits) FROM d b WHERE b.department_id IS NOT DISTINCT FROM a.department_id
          AND b.visit_date BETWEEN a.visit_date - INTERVAL 6 DAY AND a.visit_date) AS rolling_7d_visits
FROM d a
