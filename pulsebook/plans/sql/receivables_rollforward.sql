WITH current_invoice AS (
    SELECT * FROM invoice
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY paid_amount DESC, paid_at DESC NULLS LAST,
                               issued_at DESC, total_amount, visit_id) = 1
), placed AS (
    SELECT department_id, issued_at, coalesce(paid_at, issued_at) AS received_at, total_amount, paid_amount
    FROM current_invoice LEFT JOIN (SELECT DISTINCT visit_id, department_id FROM clinical_visit) USING (visit_id)
), monthly AS (
    SELECT department_id, date_trunc('month', issued_at) AS m, total_amount AS billed, 0 AS received FROM placed
    UNION ALL
    SELECT department_id, date_trunc('month', received_at), 0, paid_amount FROM placed WHERE paid_amount <> 0
), spans AS (
    SELECT department_id, unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH)) AS m
    FROM monthly GROUP BY department_id
), filled AS (
    SELECT s.department_id, s.m, coalesce(sum(billed), 0) AS billed, coalesce(sum(received), 0) AS received
    FROM spans s LEFT JOIN monthly x ON x.department_id IS NOT DISTINCT FROM s.department_id AND x.m = s.m
    GROUP BY ALL
), closed AS (
    SELECT *, sum(billed - received) OVER (PARTITION BY department_id ORDER BY m) AS closing FROM filled
)
SELECT department_id, strftime(m, '%Y-%m') AS month, closing - billed + received AS opening_balance, billed, received,
       closing AS closing_balance
FROM closed
