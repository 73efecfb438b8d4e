WITH series AS MATERIALIZED ${shared/series}, entries AS (SELECT * FROM master_list)
SELECT * FROM ${shared/report}
