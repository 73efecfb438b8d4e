SELECT file_name, scheme_code, status, if(status = 'ok', len(records), NULL) AS data_lines
FROM ${shared/judged_files}
