"""Ad hoc Spark SQL queries, with the library's two lookups available as SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfroute.plans.loading.normalise import routes
from shelfroute.plans.reports.collection import LONGEST_AWARD_ANSWER, NO_ANSWER
from shelfroute.sources.database import Database, DataDir

# Spark inlines these functions, so calling one on every row of a table costs a single join.
AWARD_LOOKUP_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION award_lookup(award STRING) RETURNS STRING
RETURN CASE WHEN (SELECT count(*) FROM books WHERE awards = award) = 1
             AND length(award) <= {LONGEST_AWARD_ANSWER} THEN award
            ELSE '{NO_ANSWER}' END
"""
ROUTE_COUNT_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION route_count(prompt STRING) RETURNS STRING
RETURN concat(coalesce(prompt, ''), CAST((SELECT count(route_id) FROM routes) AS STRING))
"""


def run_sql(spark: SparkSession, data_dir: DataDir, *, query: str) -> DataFrame:
    """Run a Spark SQL query with each table in the data directory registered as a view.

    The query can call ``award_lookup(award)`` and ``route_count(prompt)``, which return the same
    results as the corresponding jobs. The views and functions stay in the session for later queries.
    """
    db = Database(spark, data_dir)
    if "raw_busstops" in db:
        # create_views() replaces this view with the loaded routes table, if one exists.
        routes(db["raw_busstops"]).createOrReplaceTempView("routes")
    db.create_views()
    if "books" in db:
        spark.sql(AWARD_LOOKUP_FUNCTION)
    if "routes" in db or "raw_busstops" in db:
        spark.sql(ROUTE_COUNT_FUNCTION)
    return spark.sql(query)
