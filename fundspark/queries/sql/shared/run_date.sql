SELECT max(feed_date) FROM feed_lines
