"""Tables that change together.

A run writes what it adds to folders of its own and only then names itself in the table of
commits, in a single row. Readers look at named runs alone, so a run that stops halfway
leaves nothing they can see, and the tables never disagree. Nothing is deleted or replaced.
One run may write at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from relaydesk.operators.sinks import NO_TABLE

COMMITS = "number long, run string"


class TableSet:
    """The tables in ``root``; ``schemas`` gives each one's columns."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas

    def runs(self) -> list[str]:
        """The committed runs, oldest first."""
        try:
            rows = self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits").collect()
        except AnalysisException as e:
            if e.getCondition() not in NO_TABLE:
                raise
            return []
        return [r["run"] for r in sorted(rows, key=lambda r: r["number"])]

    def read(self, table: str, runs: list[str] | None = None) -> DataFrame:
        """What ``runs`` (by default all committed ones) added to ``table``."""
        paths = [f"{self.root}/{table}/run={r}" for r in (self.runs() if runs is None else runs)]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def start(self) -> Run:
        return Run(self)


class Run:
    """One run's additions, invisible until :meth:`commit`."""

    def __init__(self, tables: TableSet):
        self.tables, self.name = tables, uuid.uuid4().hex

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to ``table`` and return them as stored."""
        columns = self.tables.read(table, []).columns
        rows.select(*columns).write.parquet(f"{self.tables.root}/{table}/run={self.name}")
        return self.tables.read(table, [self.name])

    def commit(self) -> None:
        """Make everything the run wrote visible at once."""
        row = [(len(self.tables.runs()) + 1, self.name)]
        self.tables.spark.createDataFrame(row, COMMITS).coalesce(1).write.mode("append").parquet(
            f"{self.tables.root}/commits")
