"""Sources and sinks: extract readers, CSV exchange, JDBC and the warehouse tables."""
