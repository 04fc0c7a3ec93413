SELECT transaction_date,
       count(*) FILTER (role = 'before') AS rows_before, count(*) FILTER (role = 'removed') AS rows_removed,
       count(*) FILTER (role = 'added') AS rows_added, count(*) FILTER (role = 'after') AS rows_after,
       coalesce(sum(total_amount) FILTER (role = 'before'), 0)::DECIMAL(28, 2) AS revenue_before,
       coalesce(sum(total_amount) FILTER (role = 'after'), 0)::DECIMAL(28, 2) AS revenue_after
FROM (
    SELECT *, 'before' AS role FROM fact_backfill
    UNION ALL SELECT *, 'removed' FROM fact_backfill SEMI JOIN merged_increments USING (transaction_id)
    UNION ALL SELECT *, 'added' FROM merged_increments
    UNION ALL SELECT *, 'after' FROM fact_incremental
)
GROUP BY transaction_date
HAVING rows_removed + rows_added > 0
