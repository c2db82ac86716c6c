"""How far each day's readings differ from all readings before that day.

The measure is the largest gap between the two cumulative distributions. It needs, for every
day and value, how many earlier readings are at most that value. Instead of comparing every day
with every other, the days are halved again and again: two days part at exactly one level, where
the earlier one is in the left half and the later one in the right half of the same stretch. So a
running count per stretch, over values in order, answers all days of its right half at once, and
the work grows with the readings times the logarithm of the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaydesk.functions.times import utc_day
from relaydesk.plans import telemetry as TM
from relaydesk.session import new_work_dir
from relaydesk.sources.tables import read_events

VALUE_RANGES = 256


def daily_drift(readings: DataFrame, ranges: int = VALUE_RANGES) -> DataFrame:
    """``readings`` has ``feature``, ``day`` and ``value``. One row per feature and day that comes
    after another: the readings of the day and before it, and ``drift`` from 0 (same distribution)
    to 1 (no overlap).

    Values are cut into ranges at approximate quantiles and the ranges' totals are added up apart,
    so no task sorts all readings of a stretch; the result is exact.
    """
    spark = readings.sparkSession
    path = new_work_dir(spark, "daily-drift")
    readings.groupBy("feature", "day", "value").agg(F.count("*").alias("n")).write.parquet(path)
    counts = spark.read.schema("feature string, day date, value double, n long").parquet(path)

    by_day = Window.partitionBy("feature").orderBy("day")
    days = (counts.groupBy("feature", "day").agg(F.sum("n").alias("day_readings"))
            .withColumn("number", F.row_number().over(by_day) - 1)
            .withColumn("levels", F.ceil(F.log2(F.count("*").over(Window.partitionBy("feature")))).cast("int"))
            .withColumn("earlier_readings", F.sum("day_readings").over(by_day.rowsBetween(Window.unboundedPreceding, -1))))
    cuts = counts.groupBy("feature").agg(
        F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 10000).alias("cuts"))

    # Level 0 is the day by itself; at level k stretches of 2^k days are halved.
    level = F.explode(F.sequence(F.lit(0), F.col("levels"))).alias("level")
    right = F.expr("level = 0 OR shiftright(number, level - 1) % 2 = 1")
    left = F.expr("level = 0 OR shiftright(number, level - 1) % 2 = 0")
    rows = (counts.join(days, ["feature", "day"]).join(cuts, "feature")
            .select("feature", "number", "value", "n", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("range"), level)
            .select("feature", "number", "value", "range", "level", F.expr("shiftright(number, level)").alias("stretch"),
                    F.when(left, F.col("n")).otherwise(0).alias("counted"), right.alias("asks")))
    part = ["feature", "level", "stretch", "range"]
    below = Window.partitionBy(*part).orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    lower_ranges = Window.partitionBy(*part[:3]).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy(*part).agg(F.sum("counted").alias("total"))
              .select(*part, F.coalesce(F.sum("total").over(lower_ranges), F.lit(0)).alias("offset")))
    placed = (rows.withColumn("up_to", F.sum("counted").over(below))
              .withColumn("equal", F.sum("counted").over(Window.partitionBy(*part, "value")))
              .where("asks").join(totals, part).withColumn("up_to", F.col("up_to") + F.col("offset")))

    def total(column: str, own: bool):
        return F.sum(F.when((F.col("level") == 0) == F.lit(own), F.col(column)).otherwise(0))

    at_value = placed.groupBy("feature", "number", "value").agg(
        total("up_to", True).alias("own"), total("equal", True).alias("own_equal"),
        total("up_to", False).alias("earlier"), total("equal", False).alias("earlier_equal"))
    # Both distributions are steps, so the gap is widest at a value of the day or just below one.
    gap = F.greatest(F.abs(F.expr("own / day_readings - earlier / earlier_readings")),
                     F.abs(F.expr("(own - own_equal) / day_readings - (earlier - earlier_equal) / earlier_readings")))
    return (at_value.join(days.where("number > 0"), ["feature", "number"])
            .groupBy("feature", "day", "day_readings", "earlier_readings").agg(F.max(gap).alias("drift")))


def model_drift_daily(spark: SparkSession, base: str) -> DataFrame:
    """Drift of the heart rate and pace of new readings, by the UTC day their message was sent: a
    sign of when the anomaly model needs training again."""
    new = (TM.derive_changes(TM.valid_vitals(read_events(spark, base, "vitals_messages")))
           .where(F.col("event_name") == "INSERT").select(utc_day(F.col("sent_at")).alias("day"), "hr", "pace"))
    return daily_drift(new.unpivot("day", ["hr", "pace"], "feature", "value"))
