"""Keyword tagging and text embedding of papers."""
