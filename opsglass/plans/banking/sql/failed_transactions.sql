SELECT * EXCLUDE (id, status) FROM bank_transactions WHERE status = 'failed' ORDER BY created_at DESC NULLS FIRST
