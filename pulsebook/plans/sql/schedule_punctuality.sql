-- Start delay against the schedule per department, over distinct scheduled visits.
WITH v AS (
  SELECT DISTINCT * FROM clinical_visit WHERE scheduled_start IS NOT NULL
), d AS (
  SELECT department_id, date_diff('microsecond', scheduled_start, visit_start) / 60000000.0 AS delay FROM v
)
SELECT department_id, count(*) AS scheduled_visits, avg(delay) AS mean_delay_minutes,
       count(*) FILTER (WHERE delay > 15) / count(*) AS late_share
FROM d GROUP BY department_id
