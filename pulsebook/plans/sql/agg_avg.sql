-- Exact mean charged price per procedure, half up to 6 decimals (integer arithmetic).
WITH g AS (SELECT procedure_id, sum((unit_price * 100)::HUGEINT) AS s, count(unit_price) AS n
           FROM visit_procedure GROUP BY procedure_id)
SELECT procedure_id, (sign(s) * ((abs(s) * 10000 * 2 + n) // (2 * n)))::DECIMAL(38,0) / 1000000 AS mean_unit_price
FROM g
