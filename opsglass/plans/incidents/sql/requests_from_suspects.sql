SELECT request_id, ts, ip, method, endpoint, status, is_error
FROM access_logs
WHERE ip IN (SELECT ip FROM access_logs WHERE is_error GROUP BY ip HAVING count(*) > 2)
