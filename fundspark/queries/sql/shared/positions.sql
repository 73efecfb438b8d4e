SELECT isin, instrument_isin, sector, market_value, percentage_to_nav AS weight
FROM holding_uploads
WHERE isin IS NOT NULL AND instrument_isin IS NOT NULL AND percentage_to_nav BETWEEN 0 AND 100
QUALIFY row_id = max(row_id) OVER (PARTITION BY isin, instrument_isin)
