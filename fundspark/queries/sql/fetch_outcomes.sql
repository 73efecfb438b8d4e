SELECT scheme_code, from_date, to_date, bool_or(ok) AS succeeded,
       coalesce(min(attempt) FILTER (ok), count(*))::INTEGER AS attempts,
       min(response_id) FILTER (ok) AS response_id,
       first(len(records) ORDER BY attempt) FILTER (ok) AS record_count
FROM ${shared/attempts}
WHERE attempt <= 3
GROUP BY scheme_code, from_date, to_date
