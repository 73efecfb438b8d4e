SELECT *
FROM (SELECT *, unnest([isin_payout, isin_reinvest]) AS isin FROM ${shared/data_lines})
WHERE isin IS NOT NULL
