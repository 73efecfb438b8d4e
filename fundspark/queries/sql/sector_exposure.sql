WITH held AS MATERIALIZED ${shared/registered_positions}
SELECT e.*, sum(weight) OVER (PARTITION BY fund_type, sector) / invested AS type_weight
FROM (SELECT isin, coalesce(sector, 'Unclassified') AS sector, fund_type,
             count(*) AS position_count, sum(weight) AS weight
      FROM held GROUP BY 1, 2, 3) e
JOIN (SELECT fund_type, count(DISTINCT isin) AS invested FROM held GROUP BY 1) USING (fund_type)
