WITH accepted AS (
    SELECT * FROM ${shared/attempts}
    WHERE ok AND attempt <= 3
    QUALIFY attempt = min(attempt) OVER (PARTITION BY scheme_code, from_date, to_date)
),
cells AS (
    SELECT *, record ->> '$.date' AS date_text, record ->> '$.nav' AS nav_text
    FROM (SELECT response_id, generate_subscripts(records, 1)::INTEGER AS position, scheme_code,
                 from_date, to_date, unnest(records) AS record
          FROM accepted)
)
SELECT response_id, position, scheme_code, from_date, to_date,
       $date(date_text) AS nav_date, $number(nav_text) AS nav
FROM cells
WHERE nav_date IS NOT NULL AND nav IS NOT NULL
