SELECT isin, scheme_name, amc_name,
       if(isin IN (SELECT isin_reinvest FROM ${shared/current_lines}), 'shadowed', 'absent')
           AS reason,
       last_seen
FROM funds LEFT JOIN ${isin_code_map} USING (isin)
WHERE isin NOT IN (SELECT isin FROM ${master_from_registry})
