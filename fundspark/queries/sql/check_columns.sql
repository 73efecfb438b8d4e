WITH rules(table_name, required, longest, names) AS (
    VALUES ('funds', true, 12, ['isin']),
           ('funds', true, 50, ['fund_type']),
           ('funds', true, 100, ['amc_name']),
           ('funds', true, 255, ['scheme_name']),
           ('funds', false, 100, ['fund_subtype']),
           ('fund_navs', true, 12, ['isin']),
           ('fund_navs', true, NULL, ['nav_date', 'nav']),
           ('fund_returns', true, 12, ['isin']),
           ('holding_uploads', true, 12, ['isin', 'instrument_isin']),
           ('holding_uploads', true, 100, ['instrument_type']),
           ('holding_uploads', true, 255, ['instrument_name', 'scheme_name']),
           ('holding_uploads', true, NULL, ['percentage_to_nav']),
           ('holding_uploads', false, 255, ['sector', 'amc_name']),
           ('factsheet_uploads', true, 12, ['isin']),
           ('factsheet_uploads', false, 12, ['benchmark_isin']),
           ('factsheet_uploads', false, 50, ['plan_name', 'risk_category']),
           ('factsheet_uploads', false, 100, ['scheme_type', 'sub_category', 'amc', 'lock_in',
                'riskometer_launch', 'registration_number', 'scheme_code']),
           ('factsheet_uploads', false, 255, ['scheme_name', 'fund_manager', 'benchmark_name',
                'custodian', 'auditor', 'rta'])
),
documents AS (
    SELECT 'funds' AS table_name, isin AS row_key, to_json(t) AS cells FROM funds t
    UNION ALL SELECT 'fund_navs', nav_id::VARCHAR, to_json(t) FROM fund_navs t
    UNION ALL SELECT 'fund_returns', isin, to_json(t) FROM fund_returns t
    UNION ALL SELECT 'holding_uploads', row_id::VARCHAR, to_json(t) FROM holding_uploads t
    UNION ALL SELECT 'factsheet_uploads', row_id::VARCHAR, to_json(t) FROM factsheet_uploads t
)
SELECT table_name, row_key, column_name,
       CASE WHEN required AND (cells ->> column_name) IS NULL THEN 'not_null'
            WHEN length(cells ->> column_name) > longest THEN 'too_long' END AS rule
FROM documents JOIN (SELECT *, unnest(names) AS column_name FROM rules) USING (table_name)
WHERE rule IS NOT NULL
