"""Forecast loans per bus visit as the town's base demand times a monthly seasonal factor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, lit

from shelfroute.functions.lending import due_date, is_loan
from shelfroute.operators.joins import lookup
from shelfroute.plans.loading.normalise import visits
from shelfroute.plans.models import TRAINING_CUTOFF
from shelfroute.policy import EXPORT_DAY, STANDARD_TERMS, LoanTerms
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.publishing import publishing
from shelfroute.sources.scratch import materialize

TOWN = ["town", "province"]
# Prior weight, in loans. Shrinks seasonal factors towards 1 to keep them stable on sparse data.
SEASON_PRIOR_LOANS = 50


def forecast_stop_demand(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    today: date = EXPORT_DAY,
    terms: LoanTerms = STANDARD_TERMS,
) -> DataFrame:
    """Forecast loans for every bus visit on or after the cutoff, for planning bus inventory.

    Towns with no history fall back to the overall mean. Publishes ``forecast``, and ``quality``
    metrics for the forecast visits whose loans were all due before today.
    """
    db = Database(spark, data_dir)
    visit_key = [*TOWN, "stopdate"]
    loan_counts = (
        db["loans"]
        .filter(is_loan())
        .groupBy(*visit_key)
        .agg(count("*").alias("demand"))
    )
    with publishing(spark, output_dir) as version:
        demand = materialize(
            visits(db["raw_busstops"]).join(loan_counts, visit_key, "left").fillna(0)
        )
        train_visits = demand.filter(col("stopdate") < cutoff)
        future_visits = demand.filter(col("stopdate") >= cutoff)
        forecast = version.write(
            "forecast", predict_demand(train_visits, future_visits.drop("demand"))
        )
        metrics = (
            future_visits.filter(due_date(terms) < today)
            .join(forecast.withColumnRenamed("taskdate", "stopdate"), visit_key)
            .withColumn("baseline", train_visits.agg(avg("demand")).scalar())
            .agg(
                count("*").alias("n_visits"),
                _mean_absolute_error("expected_loans").alias("mean_absolute_error"),
                _mean_absolute_error("baseline").alias("baseline_error"),
            )
        )
        version.write("quality", metrics)
    return forecast


def predict_demand(train_visits: DataFrame, future_visits: DataFrame) -> DataFrame:
    """Fit on the training visits' ``demand`` and predict ``expected_loans`` for future visits."""
    mean_demand = train_visits.agg(avg("demand")).scalar()
    month = F.month("stopdate").alias("month")
    factor = (col("lent") + SEASON_PRIOR_LOANS) / (
        col("visits") * mean_demand + SEASON_PRIOR_LOANS
    )
    seasonal_factors = (
        train_visits.groupBy(month)
        .agg(F.sum("demand").alias("lent"), count("*").alias("visits"))
        .select("month", factor.alias("season"))
    )

    def with_seasonal_factor(df: DataFrame) -> DataFrame:
        # Safe to broadcast: at most twelve rows.
        joined = df.withColumn("month", month).join(
            broadcast(seasonal_factors), "month", "left"
        )
        return joined.fillna(1.0, "season")

    level = F.sum("demand") / F.sum("season")
    town_levels = (
        with_seasonal_factor(train_visits).groupBy(*TOWN).agg(level.alias("level"))
    )
    prediction = coalesce("level", mean_demand, lit(0.0)) * col("season")
    return lookup(with_seasonal_factor(future_visits), town_levels, TOWN).select(
        *TOWN, col("stopdate").alias("taskdate"), prediction.alias("expected_loans")
    )


def _mean_absolute_error(prediction_column: str) -> Column:
    return avg(F.abs(col("demand") - col(prediction_column)))
