"""Ingest, model, enrich and search research-paper metadata with PySpark."""

__version__ = "0.1.0"
