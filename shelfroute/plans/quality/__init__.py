"""Data quality checks for the feeds, staged tables and stored tables."""
