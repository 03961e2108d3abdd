WITH hours AS (
    SELECT date_trunc('hour', created_at) AS hour_start,
        ((20000 * count(*) FILTER (status_code IS NULL OR status_code < 500) + count(*)) // (2 * count(*))) / 100
            AS availability_pct
    FROM api_logs
    WHERE created_at IS NOT NULL
    GROUP BY 1
), failed AS (
    SELECT date_trunc('hour', created_at) AS failed_hour, account_number, amount
    FROM bank_transactions
    WHERE status = 'failed'
)
SELECT hour_start, availability_pct,
    (SELECT count(*) FROM failed WHERE failed_hour = hour_start) AS failed_transactions,
    (SELECT coalesce(sum(amount), 0) FROM failed WHERE failed_hour = hour_start)::DECIMAL(28, 2) AS failed_amount,
    (SELECT count(DISTINCT id) FROM failed JOIN bank_customers USING (account_number)
        WHERE failed_hour = hour_start) AS customers_affected
FROM hours
WHERE availability_pct < 99
