"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
ISO_SECONDS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def iso_second_time(text: Column) -> Column:
    """The instant written as YYYY-MM-DDTHH:MM:SSZ when the text has exactly that form
    and a valid date and time, else NULL. The trailing Z is read as UTC."""
    return F.when(F.regexp_like(text, F.lit(ISO_SECONDS)),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def iso_second_day(text: Column) -> Column:
    """The date part of a valid YYYY-MM-DDTHH:MM:SSZ text, else NULL."""
    return F.when(iso_second_time(text).isNotNull(), F.to_date(F.substring(text, 1, 10)))
