-- Episodes of care split where a visit starts more than 90 days after the previous one.
WITH v AS (SELECT DISTINCT patient_id, visit_id, visit_start FROM clinical_visit),
f AS (
  SELECT *, CASE WHEN lag(visit_start) OVER (PARTITION BY patient_id ORDER BY visit_start) IS NULL
                   OR date_diff('microsecond', lag(visit_start) OVER (PARTITION BY patient_id ORDER BY visit_start),
                                visit_start) > 90 * 86400000000 THEN 1 ELSE 0 END AS new_ep
  FROM v
), e AS (
  SELECT *, sum(new_ep) OVER (PARTITION BY patient_id ORDER BY visit_start
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no
  FROM f
)
SELECT patient_id, CAST(episode_no AS INTEGER) AS episode_no, min(visit_start) AS first_start,
       max(visit_start) AS last_start, count(DISTINCT visit_id) AS visits
FROM e GROUP BY 1, 2
