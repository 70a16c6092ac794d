"""Load the three raw feeds into the fifteen normalised tables."""
