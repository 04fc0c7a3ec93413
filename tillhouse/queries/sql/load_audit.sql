SELECT source_system, count(*) AS txn_count, max(last_updated_ts) AS latest FROM fact_incremental GROUP BY ALL
