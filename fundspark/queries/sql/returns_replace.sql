WITH reports AS (SELECT * FROM saved_reports QUALIFY run_date = max(run_date) OVER ()),
kept AS (SELECT * FROM fund_returns ANTI JOIN reports USING (isin))
SELECT * EXCLUDE (action) FROM ${shared/upserted_returns}
