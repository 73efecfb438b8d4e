WITH planned AS MATERIALIZED ${fetch_plan},
early_codes AS (
    SELECT scheme_code
    FROM ${master_code_backfill}
    WHERE scheme_code IN (SELECT scheme_code FROM planned)
    GROUP BY scheme_code
    QUALIFY row_number() OVER (ORDER BY min(row_id)) <= ceil(count(*) OVER () / 2)
),
first_run AS MATERIALIZED (
    WITH requests AS (SELECT * FROM planned SEMI JOIN early_codes USING (scheme_code))
    SELECT 'first' AS run, * FROM ${shared/replayed}
),
second_run AS (
    WITH api_responses AS (SELECT * FROM retry_responses),
    requests AS (
        SELECT * FROM planned
        ANTI JOIN (SELECT * FROM first_run WHERE succeeded) USING (scheme_code, from_date)
    )
    SELECT 'restart' AS run, * FROM ${shared/replayed}
),
sent AS MATERIALIZED (SELECT * FROM first_run UNION ALL SELECT * FROM second_run),
sizes AS (
    SELECT scheme_code, count(*) AS size
    FROM (SELECT scheme_code, nav_date FROM ${shared/series}
          UNION
          SELECT scheme_code, unnest([price.nav_date FOR price IN prices]) FROM sent)
    GROUP BY scheme_code
)
SELECT scheme_code, chunk_no,
       coalesce(max(attempts) FILTER (run = 'first'), 0) AS first_attempts,
       coalesce(max(attempts) FILTER (run = 'restart'), 0) AS restart_attempts,
       max(run) FILTER (succeeded) AS succeeded_in, max(response_id) AS response_id,
       max(len(prices)) AS price_count, coalesce(max(size), 0) AS series_prices
FROM planned JOIN sent USING (scheme_code, from_date) LEFT JOIN sizes USING (scheme_code)
GROUP BY scheme_code, chunk_no
