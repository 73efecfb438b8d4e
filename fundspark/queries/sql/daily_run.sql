WITH reports AS MATERIALIZED (
    SELECT row_id, run_date, COLUMNS(* EXCLUDE (row_id, run_date))::VARCHAR
    FROM ${refresh_and_report}
),
kept AS (SELECT * FROM fund_returns),
incoming AS ${shared/reported_prices},
prices AS ${shared/upserted_prices},
figures AS ${shared/upserted_returns}
SELECT * EXCLUDE (action), coalesce(action <> 'untouched', false) AS refreshed
FROM ${shared/fund_overview}
