-- Procedures whose mean charge (exact, half up to 6 decimals) exceeds the mean of all charges.
-- Means are computed in integer cents so the rounding is exact.
WITH cut AS (
  SELECT sum((unit_price * 100)::HUGEINT) AS s, count(unit_price) AS n FROM visit_procedure
), cut6 AS (
  SELECT sign(s) * ((abs(s) * 10000 * 2 + n) // (2 * n)) AS c6 FROM cut
), g AS (
  SELECT pm.proc_code, pm.name AS procedure_name, pm.base_price,
         sum((vp.unit_price * 100)::HUGEINT) AS s, count(vp.unit_price) AS n
  FROM procedure_master pm
  JOIN visit_procedure vp ON vp.procedure_id = pm.procedure_id
  GROUP BY pm.proc_code, pm.name, pm.base_price
), m AS (
  SELECT *, sign(s) * ((abs(s) * 10000 * 2 + n) // (2 * n)) AS m6,
            sign(s) * ((abs(s) * 2 + n) // (2 * n)) AS m2
  FROM g
)
SELECT proc_code, procedure_name,
       (m2::DECIMAL(38,0) / 100)::DECIMAL(14,2) AS avg_charged_price,
       base_price,
       CASE WHEN m6 > (base_price * 1000000)::HUGEINT THEN 'ABOVE_BASE'
            WHEN m6 < (base_price * 1000000)::HUGEINT THEN 'BELOW_BASE'
            ELSE 'AT_BASE' END AS pricing_position
FROM m, cut6
WHERE m6 > c6
ORDER BY avg_charged_price DESC
