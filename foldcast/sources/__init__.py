"""I/O for source tables, CSV, date-partitioned stores, and catalog and warehouse tables."""
