SELECT source_system, avg_order_value FROM kpi_summary
