"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from relaydesk.sources.schemas import TABLES

T0 = dt.datetime(2026, 3, 10, 12, 0, 0)


def requests_df(spark, rows):
    """rows: (seq, route, body) or (seq, route, body, received_at)."""
    full = [(r[0], r[1], r[3] if len(r) > 3 else T0 + dt.timedelta(seconds=r[0]), r[2]) for r in rows]
    return spark.createDataFrame(full, TABLES["api_requests"])


def table_df(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name])
