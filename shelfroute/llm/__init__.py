"""LLM data preparation: cleaning, deduplication, PII pseudonymisation, mixing and packing.

Each module defines one operator, a DataFrame transformation, and ends with a job that applies it to
the ``documents``, ``pages`` or ``embeddings`` table in a data directory.

All operators handle edge cases consistently. Null text is treated as empty, and invalid UTF-8 bytes
are decoded as U+FFFD. Texts are never truncated. Empty input produces an empty result with the
usual schema. Reports ignore extra columns, and functions that return documents pass them through,
regardless of their names.
"""
