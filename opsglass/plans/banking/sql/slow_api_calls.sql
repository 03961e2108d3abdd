SELECT * FROM api_logs WHERE response_ms > 500 ORDER BY response_ms DESC
