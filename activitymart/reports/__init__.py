"""Reports on the warehouse tables and on historical data in the raw exports."""
