WITH unlisted AS (
    SELECT 'master' AS source, row_id::VARCHAR AS row_key, isin, scheme_name
    FROM ${master_code_backfill} WHERE status = 'unresolved'
    UNION ALL
    SELECT 'registry', isin, isin, scheme_name FROM ${unmatched_isins} WHERE reason = 'absent'
),
sought AS MATERIALIZED (SELECT *, $words(scheme_name) AS words FROM unlisted),
listed AS MATERIALIZED (
    SELECT scheme_code, arg_max(scheme_name, line_id) AS name, $words(name) AS listed_words
    FROM ${shared/current_lines}
    GROUP BY scheme_code
),
closest AS (
    SELECT source, row_key, scheme_code, name,
           len(list_intersect(words, listed_words)) / len(list_distinct(words || listed_words))
               AS similarity
    FROM sought, listed
    WHERE len(words) > 0 AND similarity >= 0.75
    QUALIFY similarity = max(similarity) OVER (PARTITION BY source, row_key)
)
SELECT source, row_key, isin, scheme_name, min(scheme_code) AS suggested_code,
       arg_min(name, scheme_code) AS suggested_name, max(similarity) AS similarity,
       count(scheme_code) AS tied_codes
FROM unlisted LEFT JOIN closest USING (source, row_key)
GROUP BY source, row_key, isin, scheme_name
