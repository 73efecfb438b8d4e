WITH days AS (
    SELECT scheme_code, request_id, coalesce(outcome = 'ok', false) AS ok,
           from_date + unnest(range(to_date - from_date + 1))::INTEGER AS day
    FROM request_log
),
open_days AS (
    SELECT scheme_code, day,
           day - (row_number() OVER (PARTITION BY scheme_code ORDER BY day))::INTEGER AS run
    FROM days
    GROUP BY scheme_code, day
    HAVING NOT arg_max(ok, request_id)
)
SELECT scheme_code, min(day) AS from_date, max(day) AS to_date
FROM open_days
GROUP BY scheme_code, run
