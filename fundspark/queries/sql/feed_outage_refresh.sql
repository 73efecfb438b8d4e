-- The stand-in feed is read as if it were that of the run date.
WITH kept AS (SELECT * FROM main.feed_lines WHERE feed_date < ${shared/run_date}),
today AS (SELECT ${shared/run_date} AS feed_date),
feed_lines AS MATERIALIZED (
    SELECT line_id, today.feed_date, line_text
    FROM kept, today
    WHERE kept.feed_date = (SELECT max(feed_date) FROM kept)
    UNION ALL
    SELECT NULL, feed_date, '' FROM today
),
refreshed AS (
    SELECT scheme_code, count(*) FILTER (old.nav IS NULL) AS prices_added,
           count(*) FILTER (old.nav != new.nav) AS prices_changed,
           max(nav_date) AS nav_date, arg_max(new.nav, nav_date) AS nav
    FROM ${history_refresh} new LEFT JOIN ${shared/series} old USING (scheme_code, nav_date)
    GROUP BY scheme_code
)
SELECT scheme_code, route, last_date AS previous_date, coalesce(prices_added, 0) AS prices_added,
       coalesce(prices_changed, 0) AS prices_changed, nav_date, nav
FROM ${update_routes} LEFT JOIN refreshed USING (scheme_code)
