-- Each reading once, with the process that uses most memory as `top`.
SELECT *,
    [p FOR p IN processes IF p.memory_percent
        = list_max([q.memory_percent FOR q IN processes IF NOT isnan(q.memory_percent)])][1] AS top
FROM (SELECT DISTINCT ON (reading_id) * FROM host_readings)
