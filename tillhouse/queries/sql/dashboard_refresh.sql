SELECT tile, dataset, row_count, revenue::DECIMAL(28, 2) AS revenue
FROM (
    SELECT 1, 'scorecard', count(*), sum(total_revenue) FROM scorecard
    UNION ALL SELECT 2, 'revenue_trend_by_source', count(*), sum(revenue) FROM revenue_trend_by_source
    UNION ALL SELECT 3, 'revenue_by_category', count(*), sum(revenue) FROM revenue_by_category
    UNION ALL SELECT 4, 'revenue_by_source', count(*), sum(revenue) FROM revenue_by_source
    UNION ALL SELECT 5, 'store_leaderboard', count(*), sum(revenue) FROM store_leaderboard
    UNION ALL SELECT 6, 'revenue_by_city', count(*), sum(revenue) FROM revenue_by_city
    UNION ALL SELECT 7, 'loyalty_breakdown', count(*), sum(revenue) FROM loyalty_breakdown
    UNION ALL SELECT 8, 'payment_mix', count(*), sum(revenue) FROM payment_mix
    UNION ALL SELECT 9, 'weekend_pattern', count(*), NULL FROM weekend_pattern
) AS tiles(tile, dataset, row_count, revenue)
