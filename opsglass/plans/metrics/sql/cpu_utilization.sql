WITH rates AS (
    SELECT instance, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, labels,
        {name: 'mode', text: 'idle'} IN labels AS idle, sum(growth) / sum(elapsed_us) AS rate
    FROM @sample_steps
    WHERE metric = 'node_cpu_seconds_total'
    GROUP BY 1, 2, 3
    HAVING sum(elapsed_us) > 0
), known AS (
    FROM rates
    QUALIFY bool_or(idle) OVER (PARTITION BY instance, window_start, [l FOR l IN labels IF l.name = 'cpu'])
)
SELECT instance, window_start, 100 * sum(if(idle, 0, rate)) / sum(rate) AS busy_pct
FROM known
GROUP BY 1, 2
HAVING sum(rate) <> 0
