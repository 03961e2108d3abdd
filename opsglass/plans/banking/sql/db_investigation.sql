SELECT 'transaction_status_share' AS report, count(*) AS row_count FROM @transaction_status_share
UNION ALL SELECT 'failed_transactions', count(*) FROM @failed_transactions
UNION ALL SELECT 'slow_api_calls', count(*) FROM @slow_api_calls
UNION ALL SELECT 'endpoint_availability', count(*) FROM @endpoint_availability
UNION ALL SELECT 'customers_with_failures', count(*) FROM @customers_with_failures
