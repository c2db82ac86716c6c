"""Files landing in a folder, as stored-object rows, in batch or as a stream.

Spark's ``binaryFile`` source reads each file whole. It skips empty files and names
starting with ``_`` or ``.``, and a stream never re-reads a path it has seen, so a
new version of a file needs a new path; jobs that must account for every notified
key join notifications to these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The binaryFile source's own columns.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def _as_objects(df: DataFrame, root: str, bucket: str) -> DataFrame:
    prefix = root.rstrip("/") + "/"
    key = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    rel = F.when(F.substring(key, 1, len(prefix)) == prefix, F.substring(key, len(prefix) + 1, 1 << 30))
    return df.select(F.concat(F.lit(bucket + "/"), rel).alias("path"), F.lit(bucket).alias("bucket"),
                     rel.alias("object_key"), F.col("modificationTime").alias("modified_at"), "content")


def read_files(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """Every file under ``root`` as ``(path, bucket, object_key, modified_at, content)``."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return _as_objects(df, root, bucket)


def stream_file_arrivals(spark: SparkSession, root: str, bucket: str, max_files_per_trigger: int | None = None):
    """Newly created files under ``root`` as a stream of stored-object rows, oldest first."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _as_objects(reader.load(root), root, bucket)
