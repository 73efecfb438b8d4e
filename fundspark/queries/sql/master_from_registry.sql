SELECT *, row_number() OVER (ORDER BY scheme_name, isin, line_id) AS position
FROM (SELECT line_id, coalesce(a.isin, b.isin) AS isin, scheme_code, l.scheme_name
      FROM ${shared/current_lines} l
      LEFT JOIN funds a ON a.isin = isin_payout
      LEFT JOIN funds b ON b.isin = isin_reinvest)
WHERE isin IS NOT NULL
