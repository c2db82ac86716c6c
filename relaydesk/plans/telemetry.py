"""Athlete telemetry: queue messages into keyed training histories and change feeds.

Both queues deliver JSON bodies at least once: a message may come again in a later
delivery batch, and capture may repeat a row exactly (same batch and message id).
Arrival order is ``(batch_id, pos)``. The history tables keep the last write per key,
where keys are compared as exact text and timestamps are never parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaydesk.functions import json_body as J
from relaydesk.functions.times import iso_second_day, iso_second_time, utc_day
from relaydesk.operators.ranking import latest_by_key
from relaydesk.operators.sequence import with_previous
from relaydesk.sources.tables import read_events

UNDATED = "0000-00-00T00:00:00Z"
ALERT_PREFIX = "TACTICAL ALERT: Anomaly Detected! Score: "


def _bad_key(raw: Column, value: Column) -> Column:
    """A history key that is null, '' or was sent as something other than a string."""
    not_string = raw.isNotNull() & ~(J.is_string(raw) & ~J.is_json_null(raw))
    return value.isNull() | (value == F.lit("")) | not_string


# ---------------------------------------------------------------- activity

ACTIVITY_FIELDS = (("athlete_id", "athlete", "Unknown"), ("training_timestamp", "timestamp", UNDATED),
                   ("activity", "activity", "N/A"), ("status", "status", "Processed"))


def normalize_activity(messages: DataFrame) -> DataFrame:
    """Every message renamed and defaulted, with ``error`` malformed / bad_key / null."""
    obj = F.col("_obj")
    df = J.attach_parsed(messages, keys=[key for _, key, _ in ACTIVITY_FIELDS])
    ok = obj.isNotNull()
    for name, key, default in ACTIVITY_FIELDS:
        df = df.withColumn(name, F.when(ok, J.member_text_or(key, default)))
    error = (F.when(~ok, F.lit("malformed"))
             .when(_bad_key(F.col("_m_athlete"), F.col("athlete_id")) |
                   _bad_key(F.col("_m_timestamp"), F.col("training_timestamp")), F.lit("bad_key")))
    return df.withColumn("error", error).drop("_val", "_kind", "_obj", *["_m_" + key for _, key, _ in ACTIVITY_FIELDS])


def activity_normalization(spark: SparkSession, base: str) -> DataFrame:
    msgs = read_events(spark, base, "activity_messages")
    return normalize_activity(msgs).select("msg_id", "batch_id", "pos", "athlete_id", "training_timestamp",
                                           "activity", "status", "error")


def vault_activity(normalized: DataFrame) -> DataFrame:
    """Last write per (athlete_id, training_timestamp) in arrival order."""
    good = normalized.where(F.col("error").isNull())
    return latest_by_key(good, ["athlete_id", "training_timestamp"], ["batch_id", "pos", "msg_id"],
                         ["activity", "status", "msg_id", "batch_id"])


def activity_vault(spark: SparkSession, base: str) -> DataFrame:
    return vault_activity(normalize_activity(read_events(spark, base, "activity_messages")))


# ---------------------------------------------------------------- vitals

VITALS_REQUIRED = ("athlete", "timestamp", "hr", "pace")


def validate_vitals(messages: DataFrame) -> DataFrame:
    """Every message with typed fields and ``error`` malformed / missing / invalid / null."""
    obj = F.col("_obj")
    df = J.attach_parsed(messages, keys=VITALS_REQUIRED)
    m = {k: F.col("_m_" + k) for k in VITALS_REQUIRED}
    df = (df.withColumn("athlete", J.string_of(m["athlete"])).withColumn("timestamp", J.string_of(m["timestamp"]))
          .withColumn("hr", J.number_of(m["hr"])).withColumn("pace", J.number_of(m["pace"])))
    any_missing = F.lit(False)
    for k in VITALS_REQUIRED:
        any_missing = any_missing | m[k].isNull()
    invalid = (F.coalesce(F.col("athlete"), F.lit("")) == "") | (F.coalesce(F.col("timestamp"), F.lit("")) == "") \
        | F.col("hr").isNull() | F.col("pace").isNull()
    error = (F.when(obj.isNull(), F.lit("malformed")).when(any_missing, F.lit("missing"))
             .when(invalid, F.lit("invalid")))
    return df.withColumn("error", error).drop("_val", "_kind", "_obj", *["_m_" + k for k in VITALS_REQUIRED])


def vitals_validation(spark: SparkSession, base: str) -> DataFrame:
    return validate_vitals(read_events(spark, base, "vitals_messages")) \
        .select("msg_id", "batch_id", "pos", "athlete", "timestamp", "hr", "pace", "error")


def valid_vitals(messages: DataFrame) -> DataFrame:
    return validate_vitals(messages).where(F.col("error").isNull())


def ingest_vitals_once(valid: DataFrame) -> DataFrame:
    """The keyed table: last write per (athlete, timestamp) and the number of writes."""
    keys = ["athlete", "timestamp"]
    packed = F.struct("batch_id", "pos", "msg_id", "hr", "pace")
    return (valid.groupBy(*keys).agg(F.max(packed).alias("_last"), F.count("*").alias("writes"))
            .select("athlete", "timestamp", "_last.hr", "_last.pace", "writes", "_last.msg_id", "_last.batch_id"))


def vitals_ingest(spark: SparkSession, base: str) -> DataFrame:
    return ingest_vitals_once(valid_vitals(read_events(spark, base, "vitals_messages")))


def vitals_rejects(messages: DataFrame) -> DataFrame:
    """The quarantine: invalid messages with their reason."""
    return validate_vitals(messages).where(F.col("error").isNotNull()) \
        .select("msg_id", "batch_id", "pos", "sent_at", "body", "error")


CHANGE_BUCKET_BATCHES = 64


def derive_changes(writes: DataFrame, keys=("athlete", "timestamp"), image=("hr", "pace"),
                   order=("batch_id", "pos", "msg_id"), bucket: Column | None = None) -> DataFrame:
    """INSERT for a key's first write, MODIFY when the image differs from the previous
    write, nothing for an unchanged rewrite. Rows carry the new image.

    The previous write is found per (key, range of delivery batches) with the last
    image carried across ranges (:func:`with_previous`), so a key with very many
    writes is spread over many tasks.
    """
    if bucket is None:
        bucket = F.floor(F.col("batch_id") / F.lit(CHANGE_BUCKET_BATCHES)).cast("long")
    prev = with_previous(writes, list(keys), list(order), list(image), bucket, "_prev")
    changed = F.lit(False)
    for c in image:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    return (prev.withColumn("event_name", F.when(F.col("_prev").isNull(), F.lit("INSERT"))
                            .when(changed, F.lit("MODIFY")))
            .where(F.col("event_name").isNotNull())
            .drop("_prev"))


def change_feed(messages: DataFrame) -> DataFrame:
    changes = derive_changes(valid_vitals(messages))
    return changes.select("batch_id", "pos", "msg_id", "athlete", "timestamp", "event_name", "hr", "pace")


def vitals_change_feed(spark: SparkSession, base: str) -> DataFrame:
    return change_feed(read_events(spark, base, "vitals_messages"))


def reading_features(changes: DataFrame) -> DataFrame:
    """Inserts only, with the ``[hr, pace]`` feature vector."""
    return (changes.where(F.col("event_name") == "INSERT")
            .select("batch_id", "pos", "athlete", "timestamp", F.array("hr", "pace").alias("features")))


def new_reading_features(spark: SparkSession, base: str) -> DataFrame:
    return reading_features(vitals_change_feed(spark, base))


def zscore_flags(features: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Readings whose heart-rate z-score (population) is strictly above ``threshold``.

    The mean and deviation are one global aggregate, joined back as a one-row table.
    """
    hr = F.col("features")[0]
    stats = features.agg(F.avg(hr).alias("_m"), F.stddev_pop(hr).alias("_s")).withColumn("_one", F.lit(1))
    score = F.when(F.col("_s") == 0, F.lit(float("nan"))).otherwise(F.abs(hr - F.col("_m")) / F.col("_s"))
    scored = features.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one").withColumn("score", score)
    return (scored.where(~F.isnan("score") & (F.col("score") > F.lit(threshold)))
            .select("batch_id", "pos", "athlete", "timestamp", "score",
                    F.concat(F.lit(ALERT_PREFIX), F.col("score").cast("string")).alias("alert")))


def anomaly_threshold_flags(spark: SparkSession, base: str, threshold: float = 2.0) -> DataFrame:
    return zscore_flags(new_reading_features(spark, base), threshold)


# ---------------------------------------------------------------- reports

def redelivered(activity: DataFrame, vitals: DataFrame) -> DataFrame:
    both = (activity.select(F.lit("activity").alias("queue"), "msg_id", "batch_id", "body")
            .unionByName(vitals.select(F.lit("vitals").alias("queue"), "msg_id", "batch_id", "body")))
    digest = F.sha2(F.coalesce("body", F.lit("")), 256)
    per_batch = both.groupBy("queue", "msg_id", "batch_id").agg(
        F.min(digest).alias("_lo"), F.max(digest).alias("_hi"), F.count(F.when(F.col("body").isNull(), 1)).alias("_n"),
        F.count("*").alias("_rows"))
    return (per_batch.groupBy("queue", "msg_id")
            .agg(F.count("*").alias("deliveries"), F.min("batch_id").alias("first_batch_id"),
                 F.max("batch_id").alias("last_batch_id"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
                 F.sum("_n").alias("_nulls"), F.sum("_rows").alias("_rows"))
            .where(F.col("deliveries") >= 2)
            .select("queue", "msg_id", "deliveries", "first_batch_id", "last_batch_id",
                    ((F.col("_lo") == F.col("_hi")) & ((F.col("_nulls") == 0) | (F.col("_nulls") == F.col("_rows"))))
                    .alias("same_body")))


def redelivered_messages(spark: SparkSession, base: str) -> DataFrame:
    return redelivered(read_events(spark, base, "activity_messages"), read_events(spark, base, "vitals_messages"))


def athlete_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    table = vitals_ingest(spark, base)
    dated = table.withColumn("day", iso_second_day(F.col("timestamp"))).where(F.col("day").isNotNull())
    return (dated.groupBy("athlete", "day")
            .agg(F.count("*").alias("readings"), F.avg("hr").alias("avg_hr"), F.max("hr").alias("max_hr"),
                 F.avg("pace").alias("avg_pace"), F.min("pace").alias("best_pace")))


QUANTILE_ACCURACY = 10000


def hr_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    table = vitals_ingest(spark, base)
    q = F.percentile_approx("hr", [0.5, 0.95], QUANTILE_ACCURACY)
    return (table.groupBy("athlete").agg(F.count("*").alias("readings"), q.alias("_q"))
            .select("athlete", "readings", F.col("_q")[0].alias("hr_p50"), F.col("_q")[1].alias("hr_p95")))


def distinct_athletes_daily_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    valid = valid_vitals(read_events(spark, base, "vitals_messages"))
    return (valid.groupBy(utc_day(F.col("sent_at")).alias("day"))
            .agg(F.count("*").alias("messages"), F.approx_count_distinct("athlete", rsd).alias("approx_athletes")))


def reading_lateness_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    valid = valid_vitals(read_events(spark, base, "vitals_messages"))
    t = iso_second_time(F.col("timestamp"))
    late = (valid.withColumn("_t", t).where(F.col("_t").isNotNull())
            .select(utc_day(F.col("sent_at")).alias("day"),
                    ((F.unix_micros("sent_at") - F.unix_micros("_t")) / F.lit(1e6)).alias("lateness_s")))
    q = F.percentile_approx("lateness_s", [0.5, 0.99], QUANTILE_ACCURACY)
    return (late.groupBy("day").agg(F.count("*").alias("readings"), q.alias("_q"), F.max("lateness_s").alias("max_s"))
            .select("day", "readings", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p99_s"), "max_s"))


def vitals_quarantine_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of sending and reason, the vitals messages set aside, and their share
    of that day's messages: a watch on device data quality."""
    from pyspark.sql import Window
    checked = validate_vitals(read_events(spark, base, "vitals_messages"))
    per = checked.groupBy(utc_day(F.col("sent_at")).alias("day"), F.coalesce("error", F.lit("")).alias("_e")) \
        .agg(F.count("*").alias("messages"))
    total = F.sum("messages").over(Window.partitionBy("day"))
    return (per.withColumn("day_messages", total.cast("long")).where(F.col("_e") != "")
            .select("day", F.col("_e").alias("error"), "messages", "day_messages",
                    (F.col("messages") / F.col("day_messages")).alias("share")))
