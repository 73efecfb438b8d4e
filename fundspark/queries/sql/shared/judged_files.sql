WITH split AS (
    SELECT file_name,
           nullif(regexp_extract(file_name, '^([0-9]+)(\.0)?\.csv$', 1), '') AS scheme_code,
           [string_split(line, ',')
            FOR line IN string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
            IF line <> ''] AS lines
    FROM history_files
),
parts AS (
    SELECT *, lines[1] AS names, lines[2:] AS records,
           list_position(lines[1], 'Date') AS date_at, list_position(lines[1], 'NAV') AS nav_at
    FROM split
)
SELECT *,
       CASE WHEN scheme_code IS NULL THEN 'bad_name'
            WHEN coalesce(len(lines), 0) = 0 THEN 'unreadable'
            WHEN list_sort([n FOR n IN names IF n IN ('Date', 'NAV')]) <> ['Date', 'NAV']
                THEN 'bad_header'
            WHEN list_max([len(r) FOR r IN records]) > len(names) THEN 'ragged'
            WHEN len([r FOR r IN records IF r[date_at] <> '' AND $date(r[date_at]) IS NULL]) > 0
                THEN 'bad_date'
            ELSE 'ok' END AS status
FROM parts
