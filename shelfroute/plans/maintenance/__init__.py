"""Merge, update and delete jobs. Each publishes a new version of the tables it changes."""
