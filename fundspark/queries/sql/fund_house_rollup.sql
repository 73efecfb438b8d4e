SELECT ['type', 'house', 'all'][1 + grouping(amc_name) + grouping(fund_type)] AS level,
       amc_name, fund_type, count(*) AS fund_count, sum(assets) AS total_aum,
       weighted_avg(if(isfinite(expense_ratio), expense_ratio, NULL), assets) AS expense_ratio,
       weighted_avg(if(isfinite(return_1y), return_1y, NULL), assets) AS return_1y
FROM funds
LEFT JOIN (SELECT isin, expense_ratio, if(isfinite(aum) AND aum > 0, aum, NULL) AS assets
           FROM ${shared/latest_factsheets}) USING (isin)
LEFT JOIN fund_returns USING (isin)
GROUP BY ROLLUP (amc_name, fund_type)
