SELECT row_id, r.scheme_code, target_date, max(s.nav_date) AS nav_date,
       arg_max(s.nav, s.nav_date) AS nav, (target_date - max(s.nav_date))::INTEGER AS age_days
FROM (SELECT row_id, scheme_code, last_updated::DATE AS target_date FROM factsheet_uploads) r
LEFT JOIN ${shared/series} s ON s.scheme_code = r.scheme_code AND s.nav_date <= target_date
GROUP BY row_id, r.scheme_code, target_date
