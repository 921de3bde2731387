"""Exact and indexed similarity search, and cited answers built from the results."""
