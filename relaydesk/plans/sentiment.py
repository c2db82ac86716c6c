"""Four-way sentiment of text files from lexicon hit counts.

Let p and n be how many positive and negative lexicon terms occur in the lower-cased
text. The class weights are Positive max(p-n, 0), Negative max(n-p, 0), Mixed
2*min(p, n) and Neutral 0.5; each score is its weight over their sum, and the label
is the largest score, ties going to Mixed. The scores are a heuristic, not
calibrated probabilities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.functions import text as X
from relaydesk.functions.times import utc_day
from relaydesk.plans.documents import first_records
from relaydesk.sources.objects import object_text, valid_utf8
from relaydesk.sources.tables import read_events, read_table

TEXT_BUCKET = "feedback-text-91ab"
NEUTRAL_WEIGHT = 0.5


def class_scores(p: Column, n: Column) -> dict[str, Column]:
    weights = {
        "positive": F.greatest(p - n, F.lit(0)).cast("double"),
        "negative": F.greatest(n - p, F.lit(0)).cast("double"),
        "neutral": F.lit(NEUTRAL_WEIGHT),
        "mixed": (F.lit(2) * F.least(p, n)).cast("double"),
    }
    total = weights["positive"] + weights["negative"] + weights["neutral"] + weights["mixed"]
    return {k: w / total for k, w in weights.items()}


def label(scores: dict[str, Column]) -> Column:
    top = F.greatest(*scores.values())
    return (F.when(scores["mixed"] == top, "MIXED").when(scores["positive"] == top, "POSITIVE")
            .when(scores["negative"] == top, "NEGATIVE").otherwise("NEUTRAL"))


def classify(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds pos_hits, neg_hits, sentiment and the four class scores."""
    p = X.positive_hits(F.col(text_col))
    n = X.negative_hits(F.col(text_col))
    df = texts.withColumn("pos_hits", p).withColumn("neg_hits", n)
    scores = class_scores(F.col("pos_hits"), F.col("neg_hits"))
    for k, v in scores.items():
        df = df.withColumn(k, v)
    return df.withColumn("sentiment", label({k: F.col(k) for k in scores}))


def text_files(objects: DataFrame, bucket: str = TEXT_BUCKET) -> DataFrame:
    """Objects of the text bucket that are non-empty and well-formed UTF-8."""
    return (objects.where(F.col("bucket") == bucket)
            .where((F.octet_length("content") > 0) & valid_utf8(F.col("content")))
            .withColumn("text", object_text(F.col("content"))))


def sentiment_classification(spark: SparkSession, base: str) -> DataFrame:
    files = text_files(read_table(spark, base, "stored_objects"))
    return classify(files).select("path", "pos_hits", "neg_hits", "sentiment", "positive", "negative",
                                  "neutral", "mixed")


def sentiment_label_daily(spark: SparkSession, base: str) -> DataFrame:
    files = classify(text_files(read_table(spark, base, "stored_objects")))
    return (files.groupBy(utc_day(F.col("modified_at")).alias("day"), "sentiment")
            .agg(F.count("*").alias("files"), F.avg(F.col("pos_hits") - F.col("neg_hits")).alias("mean_balance")))


def file_error(content: Column) -> Column:
    return (F.when(content.isNull(), F.lit("missing_object"))
            .when(~valid_utf8(content), F.lit("invalid_utf8"))
            .when(F.octet_length(content) == 0, F.lit("empty")))


def result_key(key: Column) -> Column:
    return F.concat(F.lit("result-"), key, F.lit(".json"))


def scores_struct() -> Column:
    return F.struct(F.col("positive").alias("Positive"), F.col("negative").alias("Negative"),
                    F.col("neutral").alias("Neutral"), F.col("mixed").alias("Mixed"))


def classify_objects(objects: DataFrame) -> DataFrame:
    """Adds error, sentiment and the four scores to rows with a ``content`` column
    (NULL content meaning the object is missing)."""
    err = file_error(F.col("content"))
    ok = err.isNull()
    df = objects.withColumn("error", err).withColumn("text", F.when(ok, object_text(F.col("content"))))
    df = classify(df)
    for k in ("positive", "negative", "neutral", "mixed", "sentiment"):
        df = df.withColumn(k, F.when(F.col("error").isNull(), F.col(k)))
    return df


def file_results(events: DataFrame, objects: DataFrame, bucket: str = TEXT_BUCKET) -> DataFrame:
    """One current result per result key: the latest notification's file, classified."""
    notes = first_records(events, bucket).select("event_seq", "bucket", "raw_key", "object_key")
    latest = (notes.withColumn("result_key", result_key(F.col("raw_key")))
              .groupBy("result_key").agg(F.max(F.struct("event_seq", "raw_key", "object_key", "bucket")).alias("_n"))
              .select("result_key", "_n.*"))
    found = latest.join(objects.select("bucket", "object_key", "content"), ["bucket", "object_key"], "left")
    out = classify_objects(found)
    return out.select("result_key", "event_seq", F.col("raw_key").alias("original_file"), "error", "sentiment",
                      F.when(F.col("error").isNull(), scores_struct()).alias("scores"))


def file_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return file_results(read_events(spark, base, "object_events"), read_table(spark, base, "stored_objects"))


def write_results(results: DataFrame, path: str) -> None:
    """Append one JSON record per result key, null fields kept, stamped with the
    write time. Nothing is deleted; :func:`current_results` gives each key's latest
    record, so a rerun replaces results instead of adding copies."""
    stamped = results.withColumn("written_at", F.current_timestamp())
    stamped.write.mode("append").option("ignoreNullFields", "false").json(path)


RESULT_SCHEMA = ("result_key string, event_seq bigint, original_file string, error string, sentiment string, "
                 "scores struct<Positive:double,Negative:double,Neutral:double,Mixed:double>, written_at timestamp")


def current_results(spark: SparkSession, path: str) -> DataFrame:
    """The latest stored record of each result key."""
    from relaydesk.operators.ranking import latest_by_key
    stored = spark.read.schema(RESULT_SCHEMA).json(path)
    values = ["event_seq", "original_file", "error", "sentiment", "scores"]
    return latest_by_key(stored, ["result_key"], ["written_at", "event_seq"], values)
