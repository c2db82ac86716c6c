"""Queue and change-stream envelopes.

A queue trigger delivers a batch ``{"Records": [{"body": "<json text>"}, ...]}``; a
table change stream delivers ``{"Records": [{"eventName": ..., "dynamodb":
{"NewImage": {"HR": {"N": "150"}, ...}}}]}`` with numbers sent as tagged text. These
readers flatten both into ordered rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_TYPE = T.StructType([T.StructField("Records", T.ArrayType(T.StructType([
    T.StructField("messageId", T.StringType()), T.StructField("body", T.StringType())])))])

_TAGGED = T.StructType([T.StructField("N", T.StringType()), T.StructField("S", T.StringType())])
CHANGE_TYPE = T.StructType([T.StructField("Records", T.ArrayType(T.StructType([
    T.StructField("eventName", T.StringType()),
    T.StructField("dynamodb", T.StructType([
        T.StructField("Keys", T.StructType([T.StructField("AthleteID", _TAGGED), T.StructField("Timestamp", _TAGGED)])),
        T.StructField("NewImage", T.StructType([
            T.StructField("AthleteID", _TAGGED), T.StructField("Timestamp", _TAGGED),
            T.StructField("HR", _TAGGED), T.StructField("Pace", _TAGGED)])),
    ])),
])))])


def unpack_queue_batches(batches: DataFrame, payload: str = "payload", batch_col: str = "batch_id") -> DataFrame:
    """One row per record of each delivered batch: ``batch_id, pos, msg_id, body``,
    with ``pos`` the record's place in its batch. Unparseable batches give no rows."""
    parsed = batches.select(F.col(batch_col).alias("batch_id"), F.from_json(payload, BATCH_TYPE).alias("_p"))
    return (parsed.select("batch_id", F.posexplode("_p.Records"))
            .select("batch_id", F.col("pos").cast("int").alias("pos"), F.col("col.messageId").alias("msg_id"),
                    F.col("col.body").alias("body")))


def unpack_change_records(batches: DataFrame, payload: str = "payload", seq_col: str = "seq") -> DataFrame:
    """One row per change record: ``seq, pos, event_name, athlete, timestamp, hr, pace``.
    Tagged numbers are read with ``try_cast``, so a missing or non-numeric tag is NULL."""
    parsed = batches.select(F.col(seq_col).alias("seq"), F.from_json(payload, CHANGE_TYPE).alias("_p"))
    image = "col.dynamodb.NewImage"
    return (parsed.select("seq", F.posexplode("_p.Records"))
            .select("seq", F.col("pos").cast("int").alias("pos"), F.col("col.eventName").alias("event_name"),
                    F.col(f"{image}.AthleteID.S").alias("athlete"), F.col(f"{image}.Timestamp.S").alias("timestamp"),
                    F.col(f"{image}.HR.N").try_cast("double").alias("hr"),
                    F.col(f"{image}.Pace.N").try_cast("double").alias("pace")))
