SELECT * FROM ${shared/data_lines} WHERE feed_date = ${shared/run_date}
