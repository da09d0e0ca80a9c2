-- Visit rows per department and wall-clock hour of visit start.
SELECT department_id, date_trunc('hour', visit_start) AS window_start,
       date_trunc('hour', visit_start) + INTERVAL 1 HOUR AS window_end, count(*) AS visits
FROM clinical_visit GROUP BY 1, 2
