-- Department ids with at least two distinct visits.
SELECT department_id, count(DISTINCT visit_id) AS visits FROM clinical_visit GROUP BY department_id
HAVING count(DISTINCT visit_id) >= 2
