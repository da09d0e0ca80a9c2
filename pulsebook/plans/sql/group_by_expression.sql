-- Visit rows per month and normalised type.
SELECT strftime(visit_start, '%Y-%m') AS visit_month, upper(trim(visit_type)) AS visit_type, count(*) AS visits
FROM clinical_visit GROUP BY 1, 2
