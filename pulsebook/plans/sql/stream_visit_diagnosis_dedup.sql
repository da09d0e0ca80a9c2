-- Each distinct diagnosis row once.
SELECT DISTINCT * FROM visit_diagnosis
