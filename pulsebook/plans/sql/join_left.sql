-- Every visit with its invoice, unbilled visits kept.
SELECT v.visit_id, v.patient_id, i.invoice_id, i.total_amount
FROM clinical_visit v LEFT JOIN invoice i ON i.visit_id = v.visit_id
