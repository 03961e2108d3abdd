WITH completed AS (
    SELECT * FROM bank_transactions WHERE status = 'completed'
)
SELECT account_number, transaction_type, amount, created_at, max(id) AS last_id, count(*) AS surplus_postings,
    sum(amount)::DECIMAL(28, 2) AS surplus_amount
FROM completed t
WHERE EXISTS (
    SELECT 1 FROM completed e
    WHERE e.account_number = t.account_number AND e.transaction_type = t.transaction_type AND e.amount = t.amount
        AND e.created_at BETWEEN t.created_at - INTERVAL 1 MINUTE AND t.created_at
        AND (e.created_at < t.created_at OR e.id < t.id)
)
GROUP BY account_number, transaction_type, amount, created_at
