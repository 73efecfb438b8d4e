SELECT feed_date, scheme_code, nav_date, nav, line_id, count(*) OVER same AS valid_lines
FROM ${feed_scan}
WHERE kind = 'quote'
WINDOW same AS (PARTITION BY feed_date, scheme_code)
QUALIFY line_id = max(line_id) OVER same
