"""Data quality checks, profiling and reconciliation for the lake and the warehouse."""
