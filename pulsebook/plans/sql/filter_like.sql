-- Departments whose code starts with the clinic prefix, case ignored.
SELECT * FROM department WHERE dept_code ILIKE 'BHC-%'
