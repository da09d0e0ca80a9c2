-- Every visit row as delivered.
SELECT * FROM clinical_visit
