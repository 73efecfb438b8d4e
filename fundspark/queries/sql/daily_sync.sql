WITH reports AS (SELECT * FROM saved_reports), kept AS (SELECT * FROM fund_returns)
SELECT * FROM ${shared/upserted_returns}
