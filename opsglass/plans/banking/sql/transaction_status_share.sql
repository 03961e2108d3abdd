WITH statuses AS (
    SELECT status, count(*) AS transaction_count, sum(count(*)) OVER () AS total
    FROM bank_transactions
    GROUP BY status
)
SELECT status, transaction_count, ((20000 * transaction_count + total) // (2 * total)) / 100 AS percentage
FROM statuses
ORDER BY transaction_count DESC
