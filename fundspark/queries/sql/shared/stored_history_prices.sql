WITH series AS ${shared/series}, entries AS (SELECT * FROM master_list)
SELECT * FROM ${shared/history_prices}
