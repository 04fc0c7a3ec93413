SELECT source_system, max(last_updated_ts) AS mark FROM fact_backfill GROUP BY ALL
