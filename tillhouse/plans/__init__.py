"""ETL jobs that load raw exports through the bronze, silver and gold layers."""
