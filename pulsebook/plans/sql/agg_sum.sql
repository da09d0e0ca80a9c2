-- Billed and outstanding money per department id.
SELECT v.department_id, sum(i.total_amount) AS billed, sum(i.total_amount - i.paid_amount) AS outstanding
FROM invoice i JOIN clinical_visit v ON v.visit_id = i.visit_id GROUP BY v.department_id
