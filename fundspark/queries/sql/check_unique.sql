SELECT *, count(*) AS row_count
FROM (SELECT 'funds' AS table_name, isin, '' AS second_key FROM funds
      UNION ALL SELECT 'fund_navs', isin, nav_date::VARCHAR FROM fund_navs
      UNION ALL SELECT 'fund_returns', isin, '' FROM fund_returns
      UNION ALL SELECT 'factsheet_uploads', isin, '' FROM factsheet_uploads
      UNION ALL SELECT 'holding_uploads', isin, instrument_isin FROM holding_uploads)
WHERE isin IS NOT NULL AND second_key IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
