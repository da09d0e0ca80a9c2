-- Department codes not starting with the clinic prefix, case ignored.
SELECT 'department' AS table_name, 'ck_dept_code' AS rule, coalesce(CAST(department_id AS VARCHAR), '') AS row_key FROM department WHERE dept_code IS NOT NULL AND NOT starts_with(lower(dept_code), 'bhc-')
