"""Dashboard metrics and trend reports on categories, topics and authors."""
