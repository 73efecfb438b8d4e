WITH recorded AS MATERIALIZED ${shared/attempts},
met AS (
    SELECT p.query_string, r.scheme_code, r.from_date, r.to_date
    FROM ${fetch_plan} p
    LEFT JOIN recorded r
           ON r.scheme_code = p.scheme_code AND r.from_date <= p.to_date AND r.to_date >= p.from_date
    QUALIFY row_number() OVER (
        PARTITION BY p.query_string
        ORDER BY least(r.to_date, p.to_date) - greatest(r.from_date, p.from_date) DESC,
                 r.from_date DESC, r.to_date DESC) = 1
)
SELECT query_string AS request, attempt::INTEGER AS attempt, coalesce(ok, false) AS succeeded,
       response_id, http_status, length(body) AS body_length
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM met)
LEFT JOIN recorded USING (scheme_code, from_date, to_date, attempt)
QUALIFY attempt <= coalesce(min(attempt) FILTER (ok) OVER (PARTITION BY query_string), 3)
UNION ALL
SELECT 'feed', 1, true, NULL, 200, NULL
