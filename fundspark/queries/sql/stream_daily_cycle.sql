WITH RECURSIVE feeds AS MATERIALIZED (
    SELECT feed_date, lead(feed_date) OVER (ORDER BY feed_date) AS next_date
    FROM (SELECT DISTINCT feed_date FROM feed_lines)
),
quotes AS MATERIALIZED ${feed_quotes},
fetched AS MATERIALIZED ${fetched_prices},
states(scheme_code, feed_date, last_date) AS (
    SELECT scheme_code, (SELECT min(feed_date) FROM feeds), last_date
    FROM ${shared/tracked_codes} LEFT JOIN ${series_freshness} USING (scheme_code)
    UNION ALL
    SELECT s.scheme_code, d.next_date,
           CASE WHEN q.nav_date - last_date BETWEEN 1 AND 4 THEN q.nav_date
                WHEN last_date >= s.feed_date THEN last_date
                ELSE greatest(last_date, (
                    SELECT max(f.nav_date) FROM fetched f
                    WHERE f.scheme_code = s.scheme_code
                      AND greatest(f.from_date, f.nav_date) <= s.feed_date
                      AND f.to_date >= coalesce(last_date + 1, s.feed_date - 3650))) END
    FROM states s
    JOIN feeds d ON d.feed_date = s.feed_date AND d.next_date IS NOT NULL
    LEFT JOIN quotes q ON q.scheme_code = s.scheme_code AND q.feed_date = s.feed_date
),
mornings AS (
    SELECT *, coalesce(nav_date - last_date BETWEEN 1 AND 4, false) AS appends
    FROM states LEFT JOIN quotes USING (scheme_code, feed_date)
),
written AS (
    SELECT scheme_code, nav_date, nav, 'feed' AS source, feed_date,
           NULL::DATE AS from_date, 0::BIGINT AS response_id, 0 AS position
    FROM mornings
    WHERE appends
    UNION ALL
    SELECT scheme_code, f.nav_date, f.nav, 'fetch', feed_date, from_date, response_id, position
    FROM mornings JOIN fetched f USING (scheme_code)
    WHERE NOT appends
      AND coalesce(last_date + 1, feed_date - 3650) <= least(feed_date, f.to_date)
      AND greatest(f.from_date, f.nav_date) <= feed_date
)
SELECT scheme_code, nav_date, nav, source, feed_date
FROM written
QUALIFY row_number() OVER (
    PARTITION BY scheme_code, nav_date
    ORDER BY feed_date DESC, from_date DESC, response_id DESC, position DESC) = 1
