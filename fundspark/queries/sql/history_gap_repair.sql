WITH candidates AS (
    SELECT *, 'fetch' AS source FROM ${fetched_prices}
    UNION ALL BY NAME
    SELECT *, 'feed' AS source FROM ${feed_quotes}
)
SELECT scheme_code, nav_date, nav, source
FROM candidates
JOIN ${series_freshness} USING (scheme_code)
ANTI JOIN ${shared/series} USING (scheme_code, nav_date)
WHERE first_date < nav_date AND nav_date < last_date
QUALIFY row_number() OVER (
    PARTITION BY scheme_code, nav_date
    ORDER BY source = 'feed', from_date DESC, response_id DESC, position DESC, feed_date DESC) = 1
