"""Helpers the corpus operators share: stored intermediate tables, running totals that
do not gather a group in one task, and hash-sorted bucketed tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaydesk.session import new_work_dir

#: Inside of a regular-expression class: the ASCII space characters.
SPACE_CLASS = r"\x20\x09-\x0D"
#: The same characters as a string.
SPACES = " \t\n\x0b\x0c\r"
#: With this setting Spark removes a query's shuffle files when the query ends. Otherwise they
#: stay until the driver collects its garbage, which may be long after the whole job.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders of the tables stored so far on the way to an outcome (see :func:`outcome`).
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that later steps
    (and tasks repeated after a lost executor) read it instead of computing it again. What
    was shuffled for it is removed from the executors' disks."""
    spark = df.sparkSession
    path, before = new_work_dir(spark, job), spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def outcome(make: Callable[[], DataFrame], job: str) -> DataFrame:
    """The table that ``make`` returns, stored. The tables that ``make`` stored on the way to it
    are removed then, so they take no disk while later steps run."""
    made: list[str] = []
    outer = _on_the_way.set(made)
    try:
        found = make()
    finally:
        _on_the_way.reset(outer)
    found = stored(found, job)
    spark = found.sparkSession
    for path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return found


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """``docs`` stored with a ``number`` for every row, so that rows without an id and rows
    that repeat one can be told apart. Their columns are in the struct ``document``."""
    return stored(docs.select(F.monotonically_increasing_id().alias("number"),
                              F.struct(*docs.columns).alias("document")), job)


def with_running_total(df: DataFrame, group: str, order: str, out: str,
                       weight: Column | None = None, buckets: int = 256) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (default 1 a row) over the rows of the same
    ``group`` that come before this one.

    Rows are ordered by a hash bucket of ``order``, then by ``order``. A window runs in
    each (group, bucket) and the bucket totals, ``buckets`` rows a group, are summed
    separately, so a group with most of the rows still spreads over ``buckets`` tasks.
    ``df`` is read twice: pass a stored table. ``group`` must not be null.
    """
    amount = F.lit(1) if weight is None else weight
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy(group, "_bucket").agg(F.sum(amount).alias("_total"))
              .select(group, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")))
    inside = rows.withColumn("_inside", F.coalesce(F.sum(amount).over(before), F.lit(0)))
    return (inside.join(totals, [group, "_bucket"])
            .withColumn(out, (F.col("_inside") + F.col("_offset")).cast("long"))
            .select(*df.columns, out))


def bucket_count(spark: SparkSession, path: str, wanted: int | None) -> int:
    """The number of buckets of the table in ``path``, kept in a file that readers of the table
    skip. A new table gets ``wanted`` or the session's number of shuffle partitions."""
    files = spark._jvm.org.apache.hadoop.fs
    folder, note = files.Path(path), files.Path(path, "_buckets")
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if system.exists(note):
        stream = system.open(note)
        try:
            return stream.readInt()
        finally:
            stream.close()
    if not wanted and system.exists(folder) and len(system.listStatus(folder)):
        raise ValueError(f"{path} holds files but not their number of buckets; pass the number they were written with")
    buckets = wanted or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stream = system.create(note, False)
    try:
        stream.writeInt(buckets)
    finally:
        stream.close()
    return buckets


def latest_note(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """The number and text of the newest note that :func:`write_note` left in ``folder``; 0 and None without any."""
    files = spark._jvm.org.apache.hadoop.fs
    found = files.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    notes = found.globStatus(files.Path(folder, "_note-*")) or []
    number = max((int(note.getPath().getName().rsplit("-", 1)[1]) for note in notes), default=0)
    if not number:
        return 0, None
    stream = found.open(files.Path(folder, f"_note-{number}"))
    try:
        return number, stream.readUTF()
    finally:
        stream.close()


def write_note(spark: SparkSession, folder: str, number: int, text: str) -> None:
    """Leave a short text in ``folder``. It appears under its number only when it is complete."""
    files = spark._jvm.org.apache.hadoop.fs
    system = files.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    draft = files.Path(folder, f"_draft-{uuid.uuid4().hex}")
    stream = system.create(draft, False)
    try:
        stream.writeUTF(text)
    finally:
        stream.close()
    if not system.rename(draft, files.Path(folder, f"_note-{number}")):
        raise OSError(f"could not write note {number} in {folder}")


class SortedTable:
    """A Parquet table bucketed and sorted by a hash column, in a folder of its own.

    Joins on the key read it without a shuffle. Opening a folder that already holds the
    table continues it, with the number of buckets it was made with, whatever ``buckets``
    says; by default that is the session's number of shuffle partitions at the time, so each
    task writes one file. Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, key: str, buckets: int | None = None):
        buckets = bucket_count(spark, path, buckets)
        self.spark, self.path, self.key, self.buckets = spark, path, key, buckets
        self.name = f"sorted_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet "
                  f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")

    def append(self, rows: DataFrame) -> None:
        (rows.select(*self.read().columns).repartition(self.buckets, self.key)
         .write.insertInto(self.name))
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """The table with its bucketing, for joins against one row per key."""
        return self.spark.table(self.name)

    def plain(self) -> DataFrame:
        """The same rows without the bucketing, so that a join can split a hot key."""
        return self.spark.read.schema(self.read().schema).parquet(self.path)
