SELECT row_number() OVER (ORDER BY row_id) AS row_id, nullif(isin, '') AS isin, scheme_code,
       nullif(scheme_name, '') AS scheme_name
FROM ${master_code_backfill}
