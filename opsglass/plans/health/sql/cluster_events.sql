SELECT reading_id, host, ts,
    CASE cluster_status WHEN 'green' THEN 'info' WHEN 'yellow' THEN 'warning' ELSE 'critical' END AS level,
    CASE WHEN level <> 'critical' THEN 'Cluster status: ' || cluster_status
        WHEN cluster_status IS NULL THEN concat('Cannot connect to Elasticsearch: ', cluster_error)
        ELSE 'Elasticsearch: RED — data loss risk!' END AS message,
    CASE WHEN level = 'info' THEN 'none'
        WHEN level = 'warning' THEN 'expected on single node'
        WHEN cluster_status IS NULL THEN 'check if container is running'
        ELSE 'immediate investigation required' END AS action
FROM @distinct_readings
