WITH series AS ${history_refresh},
entries AS ${master_code_backfill},
incoming AS ${shared/history_prices}
SELECT isin, nav_date, nav, action FROM ${shared/upserted_prices}
