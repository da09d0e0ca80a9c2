-- Outstanding money per visit month over a derived table of balances.
SELECT visit_month, sum(due) AS outstanding FROM (
  SELECT strftime(v.visit_start, '%Y-%m') AS visit_month, i.total_amount - i.paid_amount AS due
  FROM invoice i JOIN clinical_visit v ON v.visit_id = i.visit_id
) balances WHERE due > 0 GROUP BY visit_month
