-- Mean charged price per procedure rounded to cents and whole units, halves away from zero.
WITH g AS (SELECT procedure_id, sum((unit_price * 100)::HUGEINT) AS s, count(unit_price) AS n
           FROM visit_procedure GROUP BY procedure_id)
SELECT procedure_id, (sign(s) * ((abs(s) * 2 + n) // (2 * n)))::DECIMAL(38,0) / 100 AS mean_cents,
       sign(s) * ((abs(s) * 2 + 100 * n) // (200 * n)) AS mean_whole
FROM g
