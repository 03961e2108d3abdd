SELECT request_id, ip, range_id, owner, country
FROM @addressed_requests LEFT JOIN ip_ranges ON address BETWEEN first_addr AND last_addr
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY last_addr::HUGEINT - first_addr, range_id) = 1
