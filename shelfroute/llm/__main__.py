"""Run an operator on a data directory, e.g. ``python -m shelfroute.llm token_counts --data DIR``."""

from shelfroute.cli import discover_jobs, main
from shelfroute.llm import (
    embeddings,
    extraction,
    fixity,
    manifest,
    mixing,
    packing,
    periodic,
    pii,
    quality,
    sharding,
    simhash,
    tokens,
    urls,
)

CLEANING_MODULES = [
    fixity,
    urls,
    extraction,
    quality,
    periodic,
    simhash,
    embeddings,
    pii,
]
ASSEMBLY_MODULES = [mixing, tokens, packing, sharding, manifest]
JOBS = discover_jobs([*CLEANING_MODULES, *ASSEMBLY_MODULES])

if __name__ == "__main__":
    main(offered=JOBS)
