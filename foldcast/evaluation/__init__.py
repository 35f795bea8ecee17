"""Classification metrics, computed as DataFrames for any grouping of a score log."""
