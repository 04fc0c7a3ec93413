SELECT incoming.*, if(stored.transaction_id IS NULL, 'inserted', 'updated') AS merge_action
FROM best_increments AS incoming
LEFT JOIN fact_backfill AS stored ON stored.transaction_id = incoming.transaction_id
WHERE stored.transaction_id IS NULL OR incoming.last_updated_ts > stored.last_updated_ts
