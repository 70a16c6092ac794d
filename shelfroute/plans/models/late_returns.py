"""Predict the probability that a loan is returned late.

Lateness depends mostly on the borrower, so the model uses each user's late-return rate. That rate
is smoothed towards the rate for their user type, which is in turn smoothed towards the overall
rate. Smoothing is stronger when there are fewer loans. Fitting aggregates the history only once.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    try_divide,
    when,
)

from shelfroute.functions.dates import to_day
from shelfroute.functions.lending import due_date, is_loan, is_open
from shelfroute.model import LOANS
from shelfroute.operators.joins import lookup
from shelfroute.plans.models import TRAINING_CUTOFF
from shelfroute.policy import EXPORT_DAY, STANDARD_TERMS, LoanTerms
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.publishing import publishing
from shelfroute.sources.scratch import materialize

# Weight of the prior (the parent group's rate), as a pseudo-count of loans.
PRIOR_LOANS = 4
RISK_DECIMALS = 4


class LatenessModel(NamedTuple):
    """Smoothed late-return rates per user and per user type.

    ``type_risks`` has one row with a null ``user_type``, which holds the overall rate.
    """

    user_risks: DataFrame
    type_risks: DataFrame

    @classmethod
    def fit(cls, loans: DataFrame, users: DataFrame, terms: LoanTerms) -> LatenessModel:
        """Fit the model on loans whose due date has passed."""
        user_counts = materialize(
            loans.groupBy("user_id")
            .agg(count("*").alias("n_loans"), count_if(_is_late(terms)).alias("n_late"))
            .join(users.select("user_id", "user_type"), "user_id", "left")
        )
        totals = [
            coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_loans", "n_late")
        ]
        overall_risk = user_counts.agg(*totals).select(_smoothed_risk(lit(0.5)))
        type_risks = materialize(
            user_counts.dropna(subset="user_type")
            .groupBy("user_type")
            .agg(*totals)
            .select("user_type", _smoothed_risk(overall_risk.scalar()))
            .unionByName(overall_risk, allowMissingColumns=True)
        )
        priors = _with_prior(user_counts, type_risks)
        return cls(priors.select("user_id", _smoothed_risk(col("prior"))), type_risks)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> LatenessModel:
        """Load the latest model that :func:`late_return_risk` published to ``output_dir``."""
        return cls(*map(Database(spark, output_dir).read, cls._fields))

    def score(self, loans: DataFrame, users: DataFrame) -> DataFrame:
        """Add a ``risk`` column to ``loans``, based only on each loan's ``user_id``."""
        user_lookup = users.select("user_id", "user_type").join(
            self.user_risks, "user_id", "full"
        )
        scored = _with_prior(lookup(loans, user_lookup, "user_id"), self.type_risks)
        return scored.select(*loans.columns, coalesce("risk", "prior").alias("risk"))


def late_return_risk(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    today: date = EXPORT_DAY,
    terms: LoanTerms = STANDARD_TERMS,
) -> DataFrame:
    """Train on loans due before the cutoff, and score the loans issued on or after it.

    Publishes the model, ``loan_risks``, and ``quality`` metrics for scored loans due before today.
    """
    db = Database(spark, data_dir)
    loans = db["loans"].filter(is_loan())
    users = db["users"]
    holdout = loans.filter(col("stopdate") >= cutoff).select(
        *LOANS.key, when(due_date(terms) < today, _is_late(terms)).alias("was_late")
    )
    with publishing(spark, output_dir) as version:
        fitted = LatenessModel.fit(loans.filter(due_date(terms) < cutoff), users, terms)
        model = LatenessModel(**version.write_all(fitted._asdict()))
        risks = version.write("loan_risks", model.score(holdout, users))
        version.write("quality", compute_roc_auc(risks.dropna(subset="was_late")))
    return risks.drop("was_late")


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve for ``risk`` against the ``was_late`` label."""
    # Rounding caps the number of bins at about 10,000, few enough to rank in a single partition.
    score_bins = predictions.groupBy(F.round("risk", RISK_DECIMALS).alias("level")).agg(
        count_if("was_late").cast("double").alias("late"),
        count_if(~col("was_late")).cast("double").alias("timely"),
    )
    negatives_below = F.sum("timely").over(Window.orderBy("level")) - col("timely") / 2
    return score_bins.withColumn("wins", col("late") * negatives_below).agg(
        coalesce(F.sum(col("late") + col("timely")), lit(0))
        .cast("long")
        .alias("n_loans"),
        try_divide(F.sum("wins"), F.sum("late") * F.sum("timely")).alias(
            "area_under_roc"
        ),
    )


def _is_late(terms: LoanTerms) -> Column:
    return is_open() | (to_day("returned_at") > due_date(terms))


def _smoothed_risk(prior: Column) -> Column:
    risk = (col("n_late") + PRIOR_LOANS * prior) / (col("n_loans") + PRIOR_LOANS)
    return risk.alias("risk")


def _with_prior(df: DataFrame, type_risks: DataFrame) -> DataFrame:
    overall_risk = (
        type_risks.filter(col("user_type").isNull()).agg(first("risk")).scalar()
    )
    joined = lookup(df, type_risks.withColumnRenamed("risk", "prior"), "user_type")
    return joined.withColumn("prior", coalesce("prior", overall_risk))
