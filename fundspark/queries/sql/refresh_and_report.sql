WITH series AS MATERIALIZED ${history_refresh}, entries AS ${master_code_backfill}
SELECT row_id, ${shared/run_date} AS run_date, * EXCLUDE (row_id) FROM ${shared/report}
