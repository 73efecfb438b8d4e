SELECT feed_date, row_number() OVER (PARTITION BY feed_date ORDER BY line_id) AS line_no,
       replace(line_text, chr(10), ' ') AS line_text
FROM feed_lines
