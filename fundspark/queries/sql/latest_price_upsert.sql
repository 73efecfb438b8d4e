WITH reports AS (SELECT * FROM saved_reports), incoming AS ${shared/reported_prices}
SELECT * FROM ${shared/upserted_prices}
