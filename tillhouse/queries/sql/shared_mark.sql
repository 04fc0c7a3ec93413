SELECT max(last_updated_ts) AS mark FROM fact_backfill
