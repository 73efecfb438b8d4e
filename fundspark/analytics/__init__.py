"""Analytics for price series, peer groups and portfolios."""
