-- Every invoice column plus its balance.
SELECT *, total_amount - paid_amount AS balance FROM invoice
