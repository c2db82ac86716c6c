"""Stable identifiers.

Ids are derived from where a record came from (its source and arrival number), never
from its content, so a rerun reproduces them and two equal requests stay two records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(namespace: str, *parts: Column) -> Column:
    """A UUID-shaped text id from an md5 of the namespace and the given columns."""
    digest = F.md5(F.concat_ws("\u001f", F.lit(namespace), *[p.cast("string") for p in parts]))
    return F.concat_ws("-", digest.substr(1, 8), digest.substr(9, 4), digest.substr(13, 4),
                       digest.substr(17, 4), digest.substr(21, 12))
