SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS attempts,
       count(*) - count(http_status) AS timeouts,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status >= 400 AND http_status <> 429) AS errors,
       count(*) FILTER (http_status < 400 AND NOT ok) AS bad_bodies,
       count(*) FILTER (ok) AS successes
FROM ${shared/attempts}
GROUP BY window_start
