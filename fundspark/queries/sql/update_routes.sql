WITH codes AS ${shared/tracked_codes}
SELECT * EXCLUDE (quote_nav) FROM ${shared/routes}
