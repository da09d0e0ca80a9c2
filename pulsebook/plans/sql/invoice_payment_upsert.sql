-- One current row per invoice: greatest paid amount, then latest payment (NULL earliest); remaining ties
-- are broken by the row's own values, greatest first.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_id
            ORDER BY paid_amount DESC NULLS LAST, paid_at DESC NULLS LAST, issued_at DESC NULLS LAST,
                     total_amount ASC NULLS FIRST, visit_id ASC NULLS FIRST,
                     visit_id DESC NULLS LAST, issued_at DESC NULLS LAST, invoice_status DESC NULLS LAST,
                     total_amount DESC NULLS LAST, paid_amount DESC NULLS LAST, paid_at DESC NULLS LAST,
                     payment_method DESC NULLS LAST, payer_type DESC NULLS LAST) AS rn
  FROM invoice) WHERE rn = 1
