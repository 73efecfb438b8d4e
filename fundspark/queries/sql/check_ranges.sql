SELECT 'fund_navs' AS table_name, nav_id::VARCHAR AS row_key, 'nav' AS column_name,
       nav AS bad_value
FROM fund_navs
WHERE nav < 0 OR isnan(nav)
UNION ALL
SELECT 'fund_returns', isin, name, figure
FROM fund_returns UNPIVOT (figure FOR name IN (
    return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y))
WHERE figure < -100 OR isnan(figure)
UNION ALL
SELECT 'holding_uploads', row_id::VARCHAR, 'percentage_to_nav', percentage_to_nav
FROM holding_uploads
WHERE percentage_to_nav < 0 OR percentage_to_nav > 100 OR isnan(percentage_to_nav)
