SELECT * EXCLUDE (merge_action) FROM fact_upsert
