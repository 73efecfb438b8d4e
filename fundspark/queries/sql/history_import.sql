SELECT scheme_code, $date(record[date_at]) AS nav_date, $number(record[nav_at]) AS nav, file_name
FROM (SELECT file_name, scheme_code, date_at, nav_at, unnest(records) AS record,
             generate_subscripts(records, 1) AS line_no
      FROM ${shared/judged_files}
      WHERE status = 'ok')
WHERE nav_date IS NOT NULL AND nav IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY scheme_code, nav_date ORDER BY file_name DESC, line_no DESC) = 1
