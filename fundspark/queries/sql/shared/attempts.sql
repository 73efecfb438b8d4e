SELECT *,
       row_number() OVER (PARTITION BY scheme_code, from_date, to_date ORDER BY response_id)
           AS attempt,
       coalesce(http_status < 400 AND json_type(if(json_valid(body), body, NULL)) = 'OBJECT', false)
           AS ok,
       json_extract(if(ok, body, NULL), '$.data.nav_groups[0].historical_records[*]') AS records
FROM api_responses
