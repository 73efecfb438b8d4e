WITH split AS (SELECT *, string_split($strip(line_text), ';') AS parts FROM feed_lines),
typed AS (
    SELECT *, if(len(parts) >= 6 AND regexp_full_match(parts[1], '[0-9]+'), parts, NULL) AS f,
           $number(f[5]) AS nav,
           CASE WHEN regexp_full_match(f[6], '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
                THEN try_strptime(f[6], '%d-%b-%Y')::DATE END AS nav_date
    FROM split
)
SELECT line_id, feed_date,
       CASE WHEN parts = [''] THEN 'blank'
            WHEN len(parts) = 1 THEN 'title'
            WHEN len(parts) < 6 THEN 'short'
            WHEN f IS NULL THEN 'header'
            WHEN f[5] IN ('', 'N.A.') THEN 'no_price'
            WHEN nav IS NULL THEN 'bad_price'
            WHEN nav_date IS NULL THEN 'bad_date'
            ELSE 'quote' END AS kind,
       f[1] AS scheme_code,
       nullif(nullif(f[2], ''), '-') AS isin_payout,
       nullif(nullif(f[3], ''), '-') AS isin_reinvest,
       f[4] AS scheme_name, nav, nav_date
FROM typed
