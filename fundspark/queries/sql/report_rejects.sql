WITH reports AS (SELECT * FROM saved_reports)
SELECT *
FROM (SELECT row_id, unnest(['prices', 'returns']) AS target, run_date, written_isin AS isin,
             unnest([prices_reason, returns_reason]) AS reason
      FROM ${shared/judged_reports})
WHERE reason IS NOT NULL
