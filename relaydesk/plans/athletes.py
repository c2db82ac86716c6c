"""Where each athlete stands: a snapshot of both training histories, and what the readings say
about each activity.

The snapshot holds the last write of every key with its place in the arrival order. The last
write of several batches is the last of their last writes, so a snapshot is refreshed from
itself and the newer delivery batches alone, in any steps, and equals one built at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaydesk.functions.times import iso_second_day, iso_second_time
from relaydesk.operators.ranking import latest_by_key
from relaydesk.operators.sequence import with_last
from relaydesk.operators.table_set import TableSet
from relaydesk.plans import telemetry as TM
from relaydesk.session import new_work_dir
from relaydesk.sources.tables import drop_copies, read_table

ARRIVAL = ["batch_id", "pos", "msg_id"]
SNAPSHOTS = {
    "activities": "athlete_id string, training_timestamp string, activity string, status string, "
                  "batch_id long, pos int, msg_id string",
    "readings": "athlete string, timestamp string, hr double, pace double, batch_id long, pos int, msg_id string",
}


def dated(column: str):
    return iso_second_time(F.col(column)).isNotNull()


def refresh_snapshots(tables: TableSet, activity: DataFrame, vitals: DataFrame) -> None:
    """Write new snapshots of both histories from the current ones and the delivery batches that
    came after them. If there are none, nothing is written."""
    current, newer = tables.runs()[-1:], {}
    for name, messages, table in (("activities", activity, "activity_messages"), ("readings", vitals, "vitals_messages")):
        last = tables.read(name, current).agg(F.max("batch_id")).first()[0] if current else None
        later = messages if last is None else messages.where(F.col("batch_id") > last)
        rows = (TM.normalize_activity if name == "activities" else TM.validate_vitals)(drop_copies(later, table))
        newer[name] = rows.where("error IS NULL")
    if current and all(rows.isEmpty() for rows in newer.values()):
        return
    run = tables.start()
    for name, keys, values in (("activities", ["athlete_id", "training_timestamp"], ["activity", "status"]),
                               ("readings", ["athlete", "timestamp"], ["hr", "pace"])):
        columns = [*keys, *values, *ARRIVAL]
        rows = tables.read(name, current).select(*columns).unionByName(newer[name].select(*columns))
        run.write(name, latest_by_key(rows, keys, ARRIVAL, [*ARRIVAL, *values]))
    run.commit()


def athlete_standing(activities: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per athlete in either history: current rows in each and the last dated ones. Both
    are added up where they lie, so an athlete with most of the rows needs no task for them all."""
    nothing = F.lit(None)
    last_activity = F.when(dated("training_timestamp"), F.struct(
        F.col("training_timestamp").alias("at"), "activity", "status"))
    last_reading = F.when(dated("timestamp"), F.struct(F.col("timestamp").alias("at"), "hr", "pace"))
    rows = (activities.select(F.col("athlete_id").alias("athlete"), F.lit(1).alias("a"), F.lit(0).alias("r"),
                              last_activity.alias("activity"),
                              nothing.cast("struct<at:string,hr:double,pace:double>").alias("reading"))
            .unionByName(readings.select("athlete", F.lit(0).alias("a"), F.lit(1).alias("r"),
                                         nothing.cast("struct<at:string,activity:string,status:string>").alias("activity"),
                                         last_reading.alias("reading"))))
    return (rows.groupBy("athlete").agg(F.sum("a").alias("activities"), F.sum("r").alias("readings"),
                                        F.max("activity").alias("activity"), F.max("reading").alias("reading"))
            .select("athlete", "activities", "readings",
                    F.col("activity.at").alias("last_activity_at"), F.col("activity.activity").alias("last_activity"),
                    F.col("activity.status").alias("last_status"), F.col("reading.at").alias("last_reading_at"),
                    F.col("reading.hr").alias("last_hr"), F.col("reading.pace").alias("last_pace")))


def store_athlete_snapshots(spark: SparkSession, base: str, out: str) -> TableSet:
    """Snapshots ``activities`` and ``readings`` in ``out``; the last run's are the current ones."""
    tables = TableSet(spark, out, SNAPSHOTS)
    refresh_snapshots(tables, read_table(spark, base, "activity_messages"), read_table(spark, base, "vitals_messages"))
    return tables


def athlete_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Where each athlete in ``base`` stands, from snapshots stored in a new folder."""
    tables = store_athlete_snapshots(spark, base, new_work_dir(spark, "athlete_snapshot"))
    current = tables.runs()[-1:]
    return athlete_standing(tables.read("activities", current), tables.read("readings", current))


INTERVAL_BUCKET_SECONDS = 6 * 3600


def training_load(activities: DataFrame, readings: DataFrame, bucket_seconds: int = INTERVAL_BUCKET_SECONDS) -> DataFrame:
    """Every dated activity with the athlete's readings from its start until the next one.

    Each reading finds its activity within a range of time of its athlete, or takes the last one
    of earlier ranges, and readings are added up where they lie.
    """
    starts = activities.where(dated("training_timestamp"))
    rows = (starts.select(F.col("athlete_id"), F.col("training_timestamp").alias("at"), F.lit(0).alias("side"),
                          F.lit(None).cast("double").alias("hr"), F.lit(None).cast("double").alias("pace"))
            .unionByName(readings.where(dated("timestamp")).select(
                F.col("athlete").alias("athlete_id"), F.col("timestamp").alias("at"), F.lit(1).alias("side"), "hr", "pace")))
    bucket = F.floor(F.unix_seconds(iso_second_time(F.col("at"))) / bucket_seconds)
    placed = with_last(rows, ["athlete_id"], ["at", "side"], F.when(F.col("side") == 0, F.col("at")), bucket, "training_timestamp")
    load = (placed.where("side = 1 AND training_timestamp IS NOT NULL").groupBy("athlete_id", "training_timestamp")
            .agg(F.count("*").alias("readings"), F.avg("hr").alias("avg_hr"), F.max("hr").alias("max_hr"),
                 F.avg("pace").alias("avg_pace")))
    return (starts.join(load, ["athlete_id", "training_timestamp"], "left")
            .select("athlete_id", "training_timestamp", "activity", "status",
                    F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), "avg_hr", "max_hr", "avg_pace"))


def activity_vitals(spark: SparkSession, base: str) -> DataFrame:
    return training_load(TM.activity_vault(spark, base), TM.vitals_ingest(spark, base))


# ---------------------------------------------------------------- effort against the weeks before

BASELINE_DAYS = 28


def effort_by_day(readings: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Each athlete's heart beats per km on every day with readings, against all their readings of
    the ``baseline_days`` calendar days before it.

    ``readings`` has ``athlete``, ``timestamp``, ``hr`` and ``pace``; those without a valid time are
    left out. Days are summed up first, and a day's baseline is put together from at most
    ``baseline_days`` such sums, so a busy athlete's readings never meet in one task.
    """
    beats = F.round(F.col("hr") * F.col("pace"), 4)
    days = (readings.select("athlete", iso_second_day(F.col("timestamp")).alias("day"), beats.alias("beats"))
            .where("day IS NOT NULL").groupBy("athlete", "day")
            .agg(F.count("*").alias("readings"), F.avg("beats").alias("beats_per_km"),
                 F.var_pop("beats").alias("_spread"), F.min("beats").alias("_least"), F.max("beats").alias("_most")))
    before = Window.partitionBy("athlete").orderBy(F.unix_date("day")).rangeBetween(-baseline_days, -1)
    known = F.struct("readings", "beats_per_km", "_spread")
    rows = (days.withColumn("_days", F.collect_list(known).over(before))
            .withColumn("baseline_readings", F.coalesce(F.sum("readings").over(before), F.lit(0)))
            .withColumn("_varies", F.min("_least").over(before) < F.max("_most").over(before)))

    def mean_of(value) -> Column:
        return F.try_divide(F.aggregate("_days", F.lit(0.0), lambda s, d: s + d["readings"] * value(d)),
                            F.col("baseline_readings"))

    rows = rows.withColumn("baseline", mean_of(lambda d: d["beats_per_km"]))
    off = mean_of(lambda d: d["_spread"] + F.pow(d["beats_per_km"] - F.col("baseline"), F.lit(2.0)))
    deviation = F.when(F.col("_varies"), F.round((F.col("beats_per_km") - F.col("baseline")) / F.sqrt(off), 6))
    return rows.select("athlete", "day", "readings", "beats_per_km", "baseline_readings", "baseline",
                       deviation.alias("deviation"))


def overtraining_watch(spark: SparkSession, base: str, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Days on which a heart works harder for the pace than in the four weeks before stand out."""
    return effort_by_day(TM.vitals_ingest(spark, base), baseline_days)
