-- Charged-price spread per procedure against its list price; the mean is exact, half up to 6 places.
WITH j AS (
  SELECT vp.procedure_id, pm.proc_code, pm.base_price, vp.unit_price
  FROM visit_procedure vp JOIN procedure_master pm ON pm.procedure_id = vp.procedure_id
), g AS (
  SELECT procedure_id, proc_code, base_price, count(*) AS charges, min(unit_price) AS min_unit_price,
         max(unit_price) AS max_unit_price, sum((unit_price * 100)::HUGEINT) AS s, count(unit_price) AS n,
         count(*) FILTER (WHERE unit_price <> base_price) AS off
  FROM j GROUP BY 1, 2, 3
)
SELECT procedure_id, proc_code, base_price, charges, min_unit_price, max_unit_price,
       (sign(s) * ((abs(s) * 10000 * 2 + n) // (2 * n)))::DECIMAL(38,0) / 1000000 AS mean_unit_price,
       off / charges AS off_base_share
FROM g
