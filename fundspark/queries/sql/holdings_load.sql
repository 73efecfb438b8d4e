SELECT isin, instrument_isin, row_id, instrument_name, sector, instrument_type, coupon, quantity,
       market_value, percentage_to_nav, yield_value
FROM holding_uploads
WHERE isin IN (SELECT isin FROM funds)
  AND percentage_to_nav BETWEEN 0 AND 100
  AND row_id::VARCHAR NOT IN (
      SELECT row_key FROM ${check_columns} WHERE table_name = 'holding_uploads')
QUALIFY row_id = max(row_id) OVER (PARTITION BY isin, instrument_isin)
