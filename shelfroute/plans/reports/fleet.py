"""Fleet reports: routes, bus service usage and driver workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    some,
)

from shelfroute.functions.dates import month_start
from shelfroute.functions.lending import is_loan, is_reservation
from shelfroute.plans.loading.normalise import routes, visits
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.feeds import STOP_FEED

ROUTE_PROMPT = "NÚMERO DE RUTAS: "


def route_count(
    spark: SparkSession, data_dir: DataDir, *, prompt: str | None = ROUTE_PROMPT
) -> DataFrame:
    """Return the route count, both as a number and as a message prefixed with ``prompt``."""
    return (
        routes(Database(spark, data_dir)["raw_busstops"])
        .agg(count("route_id").alias("n_routes"))
        .withColumn(
            "message", concat(lit(prompt or ""), F.col("n_routes").cast("string"))
        )
    )


def service_usage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return usage counts for each bus visit and the days since the town's previous visit."""
    db = Database(spark, data_dir)
    visit_key = ["town", "province", "stopdate"]
    metrics = {
        "n_loans": count_if(is_loan()),
        "n_reservations": count_if(is_reservation()),
        "n_users": count_distinct("user_id"),
    }
    usage = (
        db["loans"]
        .groupBy(*visit_key)
        .agg(*[col.alias(name) for name, col in metrics.items()])
    )
    # A town has at most one visit per day.
    prev_date = lag("stopdate").over(
        Window.partitionBy("town", "province").orderBy("stopdate")
    )
    return (
        visits(db["raw_busstops"])
        .join(usage, visit_key, "left")
        .fillna(0, list(metrics))
        .withColumn("days_since_previous", datediff("stopdate", prev_date))
        .withColumnRenamed("stopdate", "taskdate")
    )


def driver_workload(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count days worked, stops and days with violations per driver and month.

    A violation is being booked on several routes in one day, working outside the contract period,
    or driving a bus whose inspection is overdue.
    """
    shifts = STOP_FEED.clean(
        Database(spark, data_dir)["raw_busstops"],
        "stopdate",
        "town",
        "province",
        "route_id",
        "cont_start",
        "cont_end",
        "next_itv",
        passport="lib_passport",
    ).dropna(subset=["passport", "stopdate"])
    day = F.col("stopdate")
    daily_workload = shifts.groupBy("passport", "stopdate").agg(
        count_distinct("town", "province").alias("n_stops"),
        (F.min("route_id") != F.max("route_id")).alias("double_booked"),
        some((day < F.col("cont_start")) | (day > F.col("cont_end"))).alias(
            "off_contract"
        ),
        some(day > F.col("next_itv")).alias("uninspected"),
    )
    return daily_workload.groupBy(
        "passport", month_start(day).alias("month_start")
    ).agg(
        count("*").alias("n_days"),
        F.sum("n_stops").alias("n_stops"),
        count_if("double_booked").alias("n_double_booked"),
        count_if("off_contract").alias("n_off_contract"),
        count_if("uninspected").alias("n_uninspected"),
    )
