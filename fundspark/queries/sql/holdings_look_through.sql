WITH RECURSIVE held AS MATERIALIZED ${shared/positions},
stakes AS MATERIALIZED (SELECT * FROM held WHERE instrument_isin IN (SELECT isin FROM held)),
reach(isin, other) AS (
    SELECT isin, instrument_isin FROM stakes
    UNION
    SELECT r.isin, s.instrument_isin FROM reach r JOIN stakes s ON s.isin = r.other
),
paths(isin, instrument_isin, weight, depth) AS (
    SELECT isin, instrument_isin, weight, 1
    FROM held
    WHERE isin IN (SELECT isin FROM stakes
                   EXCEPT
                   SELECT isin FROM reach
                   WHERE other IN (SELECT isin FROM reach WHERE isin = other))
    UNION ALL
    SELECT p.isin, h.instrument_isin, p.weight * h.weight / 100, depth + 1
    FROM paths p JOIN held h ON h.isin = p.instrument_isin
)
SELECT isin, instrument_isin, sum(weight) AS weight, max(depth) AS depth
FROM paths
WHERE instrument_isin NOT IN (SELECT isin FROM held)
GROUP BY isin, instrument_isin
