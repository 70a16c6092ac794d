"""Batch processing of checkouts, reservations and returns from the desk request log."""
