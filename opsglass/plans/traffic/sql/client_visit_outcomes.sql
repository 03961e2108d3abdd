WITH steps AS (
    SELECT *, coalesce(is_error, false) AS failed,
        if(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ip ORDER BY ts)) <= 1800e6, NULL, ts) AS opens
    FROM access_logs LEFT JOIN endpoint_rules USING (endpoint)
    WHERE ip IS NOT NULL AND ts IS NOT NULL
), visits AS (
    SELECT ip, began, coalesce(flow, 'other') AS flow, last(failed ORDER BY ts, request_id) AS blocked,
        bool_or(failed) AS troubled
    FROM (SELECT *, max(opens) OVER (PARTITION BY ip ORDER BY ts) AS began FROM steps)
    GROUP BY 1, 2, 3
)
SELECT began::DATE AS day, flow, count(*) AS visits, count(*) FILTER (NOT troubled) AS clean_visits,
    count(*) FILTER (troubled AND NOT blocked) AS recovered_visits, count(*) FILTER (blocked) AS blocked_visits,
    count(DISTINCT ip) FILTER (blocked) AS blocked_clients
FROM visits
GROUP BY 1, 2
