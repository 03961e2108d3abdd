SELECT reading_id, 'service' AS check_name, * EXCLUDE (reading_id) FROM @service_events
UNION ALL BY NAME SELECT 'disk' AS check_name, * FROM @disk_events
UNION ALL BY NAME SELECT 'memory' AS check_name, * FROM @memory_events
UNION ALL BY NAME SELECT 'elasticsearch' AS check_name, * FROM @cluster_events
