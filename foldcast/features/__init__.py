"""Feature groups, each with one row per customer and date, and the snapshot that joins them."""
