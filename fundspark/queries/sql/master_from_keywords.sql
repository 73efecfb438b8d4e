SELECT line_id, coalesce(isin_payout, isin_reinvest) AS isin, scheme_code, scheme_name
FROM ${shared/current_lines}
WHERE isin IS NOT NULL
  AND regexp_matches(lower(scheme_name), 'orvaneth|tessily|élmaru|k\+r \(isle\)')
  AND NOT regexp_matches(lower(scheme_name), 'direct|idcw|etf|bonus option')
