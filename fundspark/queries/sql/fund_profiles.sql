WITH latest AS (
    SELECT isin, nav_date, nav
    FROM fund_navs
    WHERE isfinite(nav)
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY nav_date DESC, nav_id DESC) = 1
),
held AS (
    SELECT isin, count(*) AS positions,
           list(instrument_isin ORDER BY percentage_to_nav + 0 DESC, instrument_isin)[:10] AS top,
           list_sum(list(percentage_to_nav ORDER BY percentage_to_nav DESC)[:10]) AS weight
    FROM ${holdings_load}
    GROUP BY isin
)
SELECT isin, funds.scheme_name, fund_type, amc_name, nav_date, nav, return_1y, return_3y_carg,
       return_5y_carg, fund_manager, expense_ratio, aum, coalesce(positions, 0) AS position_count,
       coalesce(top, []) AS top_holdings, coalesce(weight, 0) AS top_weight
FROM funds
LEFT JOIN latest USING (isin)
LEFT JOIN fund_returns USING (isin)
LEFT JOIN ${factsheet_load} USING (isin)
LEFT JOIN held USING (isin)
