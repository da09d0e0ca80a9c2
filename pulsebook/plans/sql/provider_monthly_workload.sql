-- Visits, distinct patients and completed visits per provider and month.
WITH g AS (
  SELECT provider_id, strftime(visit_start, '%Y-%m') AS visit_month,
         count(DISTINCT visit_id) AS visits, count(DISTINCT patient_id) AS patients,
         count(DISTINCT visit_id) FILTER (WHERE upper(trim(visit_status)) = 'COMPLETED') AS completed_visits
  FROM clinical_visit GROUP BY 1, 2
)
SELECT g.provider_id, g.visit_month, p.first_name || ' ' || p.last_name AS provider_name,
       g.visits, g.patients, g.completed_visits
FROM g LEFT JOIN provider p ON p.provider_id = g.provider_id
