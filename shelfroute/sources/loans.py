"""Storage layouts for the ``loans`` and ``posts`` tables written by jobs.

Nearly all operations touch open loans, while nearly all rows are closed loans. Open loans are
therefore kept in a separate small table, and closed loans in a history table partitioned by return
month. A return appends one file to the current month; earlier months are unchanged until purged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from shelfroute.functions.lending import is_open
from shelfroute.model import LOANS, POSTS
from shelfroute.sources.history import History, TableLayout

OPEN_LOANS = "open_loans"
CLOSED_LOANS = TableLayout(
    "closed_loans", LOANS.schema, "stopdate", "user_id", "month", "returned_at"
)
POST_HISTORY = TableLayout(
    "posts", POSTS.schema, "stopdate", "user_id", "month", "post_date"
)


@dataclass(frozen=True)
class LoanStore:
    """The open and closed parts of ``loans``, with an interface mirroring :class:`History`."""

    open: DataFrame
    closed: History

    @classmethod
    def of(cls, df: DataFrame) -> LoanStore:
        closed = History(df.sparkSession, CLOSED_LOANS).plus(df.filter(~is_open()))
        return cls(df.filter(is_open()), closed)

    def read(self) -> DataFrame:
        """Return all loans. Any query that filters for open loans skips the closed-loan files.

        Spark prunes that branch of the union because its ``returned_at`` is non-nullable.
        """
        returned_at = coalesce(
            "returned_at", expr("TIMESTAMP_LTZ '1970-01-01 00:00:00Z'")
        )
        return self.open.unionByName(
            self.closed.read().withColumn("returned_at", returned_at)
        )

    def near(self, df: DataFrame) -> LoanStore:
        return LoanStore(self.open, self.closed.near(df))

    def apart_from(self, other: LoanStore) -> LoanStore:
        return LoanStore(self.open, self.closed.apart_from(other.closed))

    def plus(self, df: DataFrame) -> LoanStore:
        open_loans = df.filter(is_open()).select(*LOANS.columns)
        return LoanStore(
            self.open.unionByName(open_loans), self.closed.plus(df.filter(~is_open()))
        )

    def without(self, keys: DataFrame) -> LoanStore:
        remaining_open = self.open.join(keys, keys.columns, "anti").select(
            *LOANS.columns
        )
        return LoanStore(remaining_open, self.closed.without(keys))
