"""Models trained on the lending history and evaluated on held-out data."""

from datetime import date

# Train/test split: models train on data known before this date and are evaluated on later data.
TRAINING_CUTOFF = date(2024, 11, 1)
