WITH counted AS (
    SELECT * EXCLUDE (id),
        (SELECT count(*) FROM bank_transactions WHERE account_number = holder.account_number)
            AS total_transactions,
        (SELECT count(*) FROM bank_transactions WHERE account_number = holder.account_number AND status = 'failed')
            AS failed_transactions
    FROM bank_customers holder
)
SELECT * FROM counted WHERE failed_transactions > 0 ORDER BY failed_transactions DESC
