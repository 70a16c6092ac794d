"""Database versioning: applying a series of commits and tracking the changes in each."""
