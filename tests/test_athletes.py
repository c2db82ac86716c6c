"""Snapshots of both training histories, and readings by activity."""

import datetime as dt

from relaydesk.operators.table_set import TableSet
from relaydesk.plans import athletes
from relaydesk.plans import telemetry as TM
from tests.helpers import table_df

T = dt.datetime(2026, 3, 5)


def rows(df) -> list:
    return sorted(map(str, df.collect()))


def messages(spark, table, bodies):
    return table_df(spark, table, [(f"m{i}", batch, i, T, 1, body) for i, (batch, body) in enumerate(bodies)])


def current(tables):
    return [tables.read(name, tables.runs()[-1:]) for name in athletes.SNAPSHOTS]


def test_refreshed_snapshot_equals_one_built_at_once(spark, sf0001, scratch_dir):
    activity, vitals = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("activity_messages", "vitals_messages"))
    once = athletes.store_athlete_snapshots(spark, sf0001, f"{scratch_dir}/once")
    steps = TableSet(spark, f"{scratch_dir}/steps", athletes.SNAPSHOTS)
    last = vitals.selectExpr("max(batch_id)").first()[0]
    for batch in (last // 3, last // 2, last, last):
        athletes.refresh_snapshots(steps, activity.where(activity.batch_id <= batch), vitals.where(vitals.batch_id <= batch))
    assert len(steps.runs()) == 3 or activity.selectExpr("max(batch_id)").first()[0] > last
    athletes.refresh_snapshots(steps, activity, vitals)
    for a, b in zip(current(once), current(steps)):
        assert rows(a) == rows(b)
    activities, readings = current(once)
    assert rows(activities.select("athlete_id", "training_timestamp", "activity", "status", "msg_id", "batch_id")) == rows(
        TM.activity_vault(spark, sf0001))
    assert readings.count() == TM.vitals_ingest(spark, sf0001).count()


def test_standing(spark, scratch_dir):
    # Made-up messages: undated rows count but are never last, and a null activity stays null.
    activity = messages(spark, "activity_messages", [
        (1, '{"athlete":"A","timestamp":"2026-03-02T08:00:00Z","activity":"Run","status":"Done"}'),
        (2, '{"athlete":"A","timestamp":"2026-03-03T08:00:00Z","activity":null}'),
        (3, '{"athlete":"A","timestamp":"2026-13-03T08:00:00Z","activity":"Swim"}'),
        (4, '{"athlete":"A","timestamp":"2026-03-01T08:00:00Z","activity":"Late"}'), (5, "{}"), (6, "{bad")])
    vitals = messages(spark, "vitals_messages", [
        (1, '{"athlete":"a","timestamp":"2026-03-02T08:00:00Z","hr":100,"pace":5}'),
        (2, '{"athlete":"a","timestamp":"2026-03-02T08:00:00Z","hr":110,"pace":5}')])
    tables = TableSet(spark, scratch_dir, athletes.SNAPSHOTS)
    athletes.refresh_snapshots(tables, activity, vitals)
    found = {r.athlete: tuple(r)[1:] for r in athletes.athlete_standing(*current(tables)).collect()}
    assert found == {"A": (4, 0, "2026-03-03T08:00:00Z", None, "Processed", None, None, None),
                     "Unknown": (1, 0, None, None, None, None, None, None),
                     "a": (0, 1, None, None, None, "2026-03-02T08:00:00Z", 110.0, 5.0)}


def test_readings_belong_to_the_latest_activity(spark):
    day = "2026-03-05T%sZ"
    starts = spark.createDataFrame([("A", day % "08:00:00", "Run", None), ("A", day % "10:00:00", "Swim", "Done"),
                                    ("B", day % "08:00:00", "Run", "Done"), ("A", "undated", "Run", "Done")],
                                   "athlete_id string, training_timestamp string, activity string, status string")
    times = ["07:59:59", "08:00:00", "09:59:00", "10:00:00"]
    readings = spark.createDataFrame([("A", day % t, 100.0 + i, 5.0) for i, t in enumerate(times)] +
                                     [("A", "2026-04-01T00:00:00Z", 120.0, 7.0), ("C", day % "09:00:00", 1.0, 1.0), ("A", "x", 1.0, 1.0)],
                                     "athlete string, timestamp string, hr double, pace double")
    for seconds in (60, 7200, 10 ** 9):
        found = {tuple(r)[:2]: tuple(r)[2:] for r in athletes.training_load(starts, readings, seconds).collect()}
        assert found == {("A", day % "08:00:00"): ("Run", None, 2, 101.5, 102.0, 5.0),
                         ("A", day % "10:00:00"): ("Swim", "Done", 2, 111.5, 120.0, 6.0),
                         ("B", day % "08:00:00"): ("Run", "Done", 0, None, None, None)}
