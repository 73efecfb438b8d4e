SELECT * FROM factsheet_uploads QUALIFY row_id = max(row_id) OVER (PARTITION BY isin)
