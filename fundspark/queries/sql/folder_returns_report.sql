WITH series AS MATERIALIZED ${history_import}, entries AS (SELECT * FROM master_list)
SELECT * FROM ${shared/report}
