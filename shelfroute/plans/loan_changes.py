"""Incremental changes to ``loans``, the largest table, applied without rewriting its history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfroute.functions.lending import is_open
from shelfroute.model import LOANS
from shelfroute.operators.constraints import conform_to_schema
from shelfroute.operators.differences import diff_rows
from shelfroute.operators.joins import bloom_prefilter, union_all, anti_join_keys
from shelfroute.sources.loans import LoanStore

LOAN_KEY = list(LOANS.key)


class LoanChanges:
    """A changeset with at most one change per key and no changes to closed loans.

    A change with a ``loan_type`` is a full row to upsert. A change with only the key and
    ``returned_at`` closes the stored loan, and a key-only change deletes it. ``touching`` is an
    optional, cheaper source of the same keys and may contain duplicates.
    """

    def __init__(self, *change_dfs: DataFrame, touching: DataFrame | None = None):
        self.changes = conform_to_schema(union_all(change_dfs), LOANS)
        self.keys = (self.changes if touching is None else touching).select(*LOAN_KEY)

    def applied_to(self, loans: DataFrame) -> DataFrame:
        """Apply the changes to a subset of ``loans``. Closed loans bypass the join."""
        is_upsert_or_delete = _is_full_row() | is_open()
        change_flags = self.changes.select(
            *LOAN_KEY, "returned_at", is_upsert_or_delete.alias("leaves")
        )
        retained = (
            _get_open_loans(loans)
            .join(change_flags, LOAN_KEY, "left")
            .filter("leaves IS NOT TRUE")
        )
        upserts = self.changes.filter(_is_full_row())
        return union_all([loans.filter(~is_open()), upserts, retained.drop("leaves")])

    def committed_to(self, store: LoanStore, *, may_close: bool = True) -> LoanStore:
        """Return a new store with the open loans updated and newly closed loans appended."""
        open_upserts = self.changes.filter(_is_full_row() & is_open())
        open_loans = anti_join_keys(store.open, self.keys).unionByName(open_upserts)
        if not may_close:
            return LoanStore(open_loans, store.closed)
        return LoanStore(
            open_loans,
            store.closed.plus(self.changed_rows(store.open).filter(~is_open())),
        )

    def changed_rows(self, loans: DataFrame) -> DataFrame:
        """Return the upserted and newly closed rows with their updated values."""
        return_times = self.changes.filter(~_is_full_row() & ~is_open()).select(
            *LOAN_KEY, "returned_at"
        )
        closed = bloom_prefilter(_get_open_loans(loans), self.keys, LOAN_KEY).join(
            return_times, LOAN_KEY
        )
        return self.changes.filter(_is_full_row()).unionByName(closed)

    def differences_from(self, open_loans: DataFrame) -> DataFrame:
        """Return the net diff, with the ``old`` and ``new`` row for each key."""
        affected = bloom_prefilter(open_loans, self.keys, LOAN_KEY).join(
            self.keys, LOAN_KEY, "semi"
        )
        return diff_rows(affected, self.changed_rows(open_loans), LOAN_KEY)

    def removed_keys(self) -> DataFrame:
        return self.changes.filter(~_is_full_row() & is_open()).select(*LOAN_KEY)


def _is_full_row() -> Column:
    return col("loan_type").isNotNull()


def _get_open_loans(loans: DataFrame) -> DataFrame:
    return loans.filter(is_open()).drop("returned_at")
