-- Every distinct patient id with its balance from a correlated subquery.
SELECT p.patient_id,
       (SELECT sum(i.total_amount - i.paid_amount) FROM invoice i JOIN clinical_visit v ON v.visit_id = i.visit_id
         WHERE v.patient_id = p.patient_id) AS total_outstanding
FROM (SELECT DISTINCT patient_id FROM patient) p
