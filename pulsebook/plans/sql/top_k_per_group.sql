-- The three most performed procedures per department, ties kept.
WITH c AS (
  SELECT v.department_id, vp.procedure_id, count(*) AS performed
  FROM visit_procedure vp JOIN (SELECT DISTINCT visit_id, department_id FROM clinical_visit) v ON v.visit_id = vp.visit_id GROUP BY 1, 2
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY department_id ORDER BY performed DESC) AS INTEGER) AS procedure_rank FROM c)
SELECT * FROM r WHERE procedure_rank <= 3
