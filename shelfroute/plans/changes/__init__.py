"""Rules triggered by row changes: read counts, post validation and deregistration."""
