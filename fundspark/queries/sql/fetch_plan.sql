WITH RECURSIVE chunks(scheme_code, chunk_no, from_date, fetch_to) AS (
    SELECT scheme_code, 1, fetch_from, fetch_to
    FROM ${update_routes}
    WHERE route IN ('full', 'incremental')
    UNION ALL
    SELECT scheme_code, chunk_no + 1, from_date + 1819, fetch_to
    FROM chunks
    WHERE from_date + 1818 < fetch_to
)
SELECT scheme_code, chunk_no, from_date, least(from_date + 1818, fetch_to) AS to_date,
       concat('query_type=historical_period&from_date=', from_date, '&to_date=', to_date,
              '&sd_id=', scheme_code) AS query_string
FROM chunks
