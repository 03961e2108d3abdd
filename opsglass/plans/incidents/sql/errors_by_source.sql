SELECT ip, count(*) AS errors, network FROM @addressed_requests WHERE is_error GROUP BY ip, network
