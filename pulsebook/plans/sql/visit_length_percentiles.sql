-- Nearest-rank median and 90th percentile of visit length in minutes per visit type.
WITH v AS (
  SELECT DISTINCT visit_id, visit_type, visit_start, visit_end FROM clinical_visit
  WHERE visit_end IS NOT NULL AND visit_end >= visit_start
), l AS (
  SELECT upper(trim(visit_type)) AS visit_type,
         date_diff('microsecond', visit_start, visit_end) / 60000000.0 AS minutes FROM v
), r AS (
  SELECT *, row_number() OVER (PARTITION BY visit_type ORDER BY minutes) AS pos,
         count(*) OVER (PARTITION BY visit_type) AS n FROM l
)
SELECT visit_type, max(n) AS visits,
       max(minutes) FILTER (WHERE pos = ceil(0.5 * n)) AS median_minutes,
       max(minutes) FILTER (WHERE pos = ceil(0.9 * n)) AS p90_minutes
FROM r GROUP BY visit_type
