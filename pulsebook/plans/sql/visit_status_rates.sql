-- No-show and cancellation rates per department and month.
SELECT department_id, strftime(visit_start, '%Y-%m') AS visit_month,
       count(DISTINCT visit_id) AS visits,
       count(DISTINCT visit_id) FILTER (WHERE upper(trim(visit_status)) = 'NO_SHOW') / count(DISTINCT visit_id)
         AS no_show_rate,
       count(DISTINCT visit_id) FILTER (WHERE upper(trim(visit_status)) = 'CANCELLED') / count(DISTINCT visit_id)
         AS cancel_rate
FROM clinical_visit GROUP BY 1, 2
