SELECT isin, last(scheme_code ORDER BY feed_date, line_id) AS scheme_code,
       count(DISTINCT scheme_code) AS code_count,
       min(feed_date) AS first_seen, max(feed_date) AS last_seen
FROM ${shared/listed_isins}
GROUP BY isin
