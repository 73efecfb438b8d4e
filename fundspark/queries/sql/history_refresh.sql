WITH codes AS ${shared/tracked_codes}
SELECT * FROM ${shared/refreshed_store}
