SELECT *
FROM (SELECT 'fund_navs' AS table_name, nav_id::VARCHAR AS row_key, isin FROM fund_navs
      UNION ALL SELECT 'fund_returns', isin, isin FROM fund_returns
      UNION ALL SELECT 'factsheet_uploads', row_id::VARCHAR, isin FROM factsheet_uploads
      UNION ALL SELECT 'holding_uploads', row_id::VARCHAR, isin FROM holding_uploads)
WHERE isin IS NOT NULL AND isin NOT IN (SELECT isin FROM funds)
