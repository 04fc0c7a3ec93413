SELECT * FROM winning_increments
UNION ALL
SELECT *, 'kept' FROM fact_backfill ANTI JOIN winning_increments USING (transaction_id)
