-- Monthly billed amount per department and its running total in month order.
WITH m AS (
  SELECT d.name AS department_name, strftime(v.visit_start, '%Y-%m') AS billing_month,
         sum(i.total_amount) AS monthly_billed
  FROM invoice i JOIN clinical_visit v ON v.visit_id = i.visit_id
  JOIN department d ON d.department_id = v.department_id
  GROUP BY 1, 2
)
SELECT department_name, billing_month, monthly_billed,
       sum(monthly_billed) OVER (PARTITION BY department_name ORDER BY billing_month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_billed
FROM m
