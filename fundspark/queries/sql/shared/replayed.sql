-- Needs `requests`, and answers each from `api_responses`. `prices` has its last price per date.
WITH recorded AS MATERIALIZED ${shared/attempts},
met AS (
    SELECT p.scheme_code, p.from_date, p.to_date, r.from_date AS met_from, r.to_date AS met_to
    FROM requests p
    LEFT JOIN recorded r
           ON r.scheme_code = p.scheme_code AND r.from_date <= p.to_date AND r.to_date >= p.from_date
    QUALIFY row_number() OVER (
        PARTITION BY p.scheme_code, p.from_date
        ORDER BY least(r.to_date, p.to_date) - greatest(r.from_date, p.from_date) DESC,
                 r.from_date DESC, r.to_date DESC) = 1
),
accepted AS (
    SELECT scheme_code, from_date AS met_from, to_date AS met_to, min(attempt) AS attempts,
           min(response_id) AS response_id
    FROM recorded
    WHERE ok AND attempt <= 3
    GROUP BY ALL
),
priced AS (
    SELECT response_id, list({'nav_date': nav_date, 'nav': nav}) AS prices
    FROM (SELECT response_id, nav_date, arg_max(nav, position) AS nav
          FROM ${fetched_prices} GROUP BY ALL)
    GROUP BY response_id
)
SELECT scheme_code, from_date, to_date, coalesce(attempts, 3)::INTEGER AS attempts,
       response_id IS NOT NULL AS succeeded, response_id, coalesce(prices, []) AS prices
FROM met
LEFT JOIN accepted USING (scheme_code, met_from, met_to)
LEFT JOIN priced USING (response_id)
