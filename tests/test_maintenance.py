import pytest

from shelfroute.model import COPIES, LOANS
from shelfroute.operators.constraints import conform_to_schema
from shelfroute.plans.maintenance import sql
from tests.support import (
    query,
    rows,
)

LOAN_KEY_SQL = ", ".join(LOANS.key)
DELETED_ROWS_SQL = "(FROM report WHERE outcome = 'deleted')"
TOWNS_IN_USE_SQL = """(
    SELECT town, province FROM library_users
    UNION SELECT town, province FROM loans JOIN visits USING (town, province, stopdate))"""


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    input_df = spark.createDataFrame(
        [("C1", None)], "signature string, copy_condition string"
    )
    assert rows(conform_to_schema(input_df, COPIES)) == [("C1", None, None, None, None)]
    assert rows(conform_to_schema(input_df.select("signature"), COPIES)) == [
        ("C1", None, "G", None, None)
    ]
