SELECT isin, row_id, scheme_name, benchmark_isin, fund_manager, exit_load, expense_ratio, aum,
       launch_date, count(*) FILTER (sound) OVER fund AS valid_uploads,
       count(*) FILTER (NOT sound) OVER fund AS rejected_uploads
FROM (SELECT *, row_id::VARCHAR NOT IN (
                    SELECT row_key FROM ${check_columns} WHERE table_name = 'factsheet_uploads'
                ) AS sound
      FROM factsheet_uploads
      WHERE isin IN (SELECT isin FROM funds))
WINDOW fund AS (PARTITION BY isin)
QUALIFY row_id = max(row_id) FILTER (sound) OVER fund
