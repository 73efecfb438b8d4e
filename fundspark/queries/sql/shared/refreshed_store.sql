-- Needs `codes`.
WITH routes AS MATERIALIZED ${shared/routes},
offered AS (
    SELECT *, 'stored' AS source FROM ${shared/series}
    UNION ALL BY NAME
    SELECT scheme_code, quote_date AS nav_date, quote_nav AS nav, 'feed' AS source
    FROM routes WHERE route = 'append'
    UNION ALL BY NAME
    SELECT f.*, 'fetch' AS source
    FROM ${fetched_prices} f
    JOIN routes r
      ON r.scheme_code = f.scheme_code AND f.from_date <= r.fetch_to AND f.to_date >= r.fetch_from
)
SELECT scheme_code, nav_date, nav, source
FROM offered
QUALIFY row_number() OVER (
    PARTITION BY scheme_code, nav_date
    ORDER BY source = 'stored', from_date DESC, response_id DESC, position DESC) = 1
