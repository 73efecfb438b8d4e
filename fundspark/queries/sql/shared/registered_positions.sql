SELECT p.*, f.fund_type, f.amc_name, count(*) OVER (PARTITION BY isin) AS fund_size
FROM ${shared/positions} p JOIN funds f USING (isin)
