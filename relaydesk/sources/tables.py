"""Read the raw tables of a data folder with their declared schemas.

Each table is a Parquet file (or folder) named ``<table>.parquet`` under a base
folder. Readers deduplicate the capture copies each table is known to carry, keyed
on the columns that identify a copy, so downstream jobs see every event once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relaydesk.sources.schemas import TABLES

# Columns whose equality marks two rows as copies of one captured event.
COPY_KEYS = {
    "api_requests": ["seq"],
    "activity_messages": ["batch_id", "msg_id"],
    "vitals_messages": ["batch_id", "msg_id"],
    "object_events": ["event_seq"],
    "receive_attempts": ["attempt_seq"],
    "text_blocks": ["path", "pos"],
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The raw table, with its declared schema and every row as stored."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def drop_copies(df: DataFrame, name: str) -> DataFrame:
    """Keep one row of each group of capture copies of table ``name``.

    Copies are identical rows, so this is a plain ``distinct()``: a hash aggregate
    that also drops copies map-side before the shuffle. (``dropDuplicates(keys)``
    would plan a sort-based aggregate with ``first()`` over every other column.)
    """
    return df.distinct() if name in COPY_KEYS else df


def read_events(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table with capture copies removed."""
    return drop_copies(read_table(spark, base, name), name)
