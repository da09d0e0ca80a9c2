-- Procedures performed per department, one count per category.
WITH d AS (SELECT DISTINCT visit_id, department_id FROM clinical_visit),
j AS (
  SELECT d.department_id, upper(trim(pm.category)) AS cat
  FROM visit_procedure vp JOIN d ON d.visit_id = vp.visit_id
  LEFT JOIN procedure_master pm ON pm.procedure_id = vp.procedure_id
)
SELECT department_id,
       count(*) FILTER (WHERE cat = 'CONSULT') AS consult,
       count(*) FILTER (WHERE cat = 'ECG') AS ecg,
       count(*) FILTER (WHERE cat = 'ECHO') AS echo,
       count(*) FILTER (WHERE cat = 'STRESS_TEST') AS stress_test,
       count(*) FILTER (WHERE cat = 'HOLTER') AS holter,
       count(*) FILTER (WHERE cat = 'OTHER') AS other,
       count(*) FILTER (WHERE cat IS NULL OR cat NOT IN ('CONSULT', 'ECG', 'ECHO', 'STRESS_TEST', 'HOLTER', 'OTHER'))
         AS unmatched
FROM j GROUP BY department_id
