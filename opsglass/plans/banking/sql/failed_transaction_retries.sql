SELECT f.id, f.account_number, f.amount, r.id AS retry_id,
    (epoch_us(r.created_at) - epoch_us(f.created_at)) / 1e6 AS retry_after_s
FROM bank_transactions f
LEFT JOIN bank_transactions r ON r.status = 'completed' AND r.account_number = f.account_number
    AND r.transaction_type = f.transaction_type AND r.amount = f.amount
    AND r.created_at > f.created_at AND r.created_at <= f.created_at + INTERVAL 30 MINUTES
WHERE f.status = 'failed'
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY r.created_at, r.id) = 1
