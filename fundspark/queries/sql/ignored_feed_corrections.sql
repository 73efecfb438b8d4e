SELECT scheme_code, nav_date, feed_date, q.nav AS feed_nav, s.nav AS stored_nav
FROM ${feed_quotes} q JOIN ${shared/series} s USING (scheme_code, nav_date)
QUALIFY feed_date = max(feed_date) OVER (PARTITION BY scheme_code, nav_date) AND q.nav <> s.nav
