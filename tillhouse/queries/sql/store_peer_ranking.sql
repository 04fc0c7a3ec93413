WITH ranked AS (
    SELECT *, count(*) OVER peers AS peer_count, rank() OVER (PARTITION BY store_type ORDER BY revenue DESC) AS peer_rank,
           list_sort(list(revenue) OVER peers) AS sorted
    FROM (
        SELECT store_id, store_type, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
        FROM denormalized_sales
        GROUP BY ALL
    )
    WINDOW peers AS (PARTITION BY store_type)
)
SELECT * EXCLUDE (sorted),
       round((sorted[(peer_count + 1) // 2] + sorted[peer_count // 2 + 1]) * 0.5, 2)::DECIMAL(28, 2) AS peer_median
FROM ranked
