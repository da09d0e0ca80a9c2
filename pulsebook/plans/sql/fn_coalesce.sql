-- Every patient row's balance, 0 when none.
SELECT p.patient_id, coalesce(o.owed, 0) AS balance
FROM patient p LEFT JOIN (
  SELECT v.patient_id, sum(i.total_amount - i.paid_amount) AS owed
  FROM invoice i JOIN clinical_visit v ON v.visit_id = i.visit_id GROUP BY v.patient_id
) o ON o.patient_id = p.patient_id
