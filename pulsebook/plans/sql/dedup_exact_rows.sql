-- One copy of each distinct procedure row.
SELECT DISTINCT * FROM visit_procedure
