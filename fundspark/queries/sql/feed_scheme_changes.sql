WITH feeds AS (
    SELECT feed_date, lag(feed_date) OVER (ORDER BY feed_date) AS earlier
    FROM (SELECT DISTINCT feed_date FROM feed_lines)
),
entries AS (
    SELECT * FROM ${shared/data_lines}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY feed_date, scheme_code)
)
SELECT d.feed_date, c.scheme_code,
       CASE WHEN o.line_id IS NULL THEN 'added'
            WHEN n.line_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.isin_payout AS old_payout, o.isin_reinvest AS old_reinvest, o.scheme_name AS old_name,
       n.isin_payout AS new_payout, n.isin_reinvest AS new_reinvest, n.scheme_name AS new_name
FROM feeds d
JOIN (SELECT DISTINCT scheme_code FROM entries) c ON d.earlier IS NOT NULL
LEFT JOIN entries o ON o.scheme_code = c.scheme_code AND o.feed_date = d.earlier
LEFT JOIN entries n ON n.scheme_code = c.scheme_code AND n.feed_date = d.feed_date
WHERE (old_payout, old_reinvest, old_name) IS DISTINCT FROM (new_payout, new_reinvest, new_name)
