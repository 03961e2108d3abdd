-- Every listed instance with its job.
SELECT target.instance, min(target.job) AS job
FROM (SELECT unnest(targets) AS target FROM fleet_hosts)
WHERE target.instance IS NOT NULL
GROUP BY 1
