import datetime as dt

from pyspark.sql import functions as F

from relaydesk.plans import telemetry as TM
from tests.helpers import table_df

T = dt.datetime(2026, 3, 5)


def _msgs(spark, bodies):
    return table_df(spark, "vitals_messages", [(f"m{i}", b, p, T, 1, body) for i, (b, p, body) in enumerate(bodies)])


def test_vitals_validation(spark):
    # Made-up readings, some deliberately malformed.
    msgs = _msgs(spark, [
        (1, 0, '{"athlete":"A","timestamp":"t1","hr":150,"pace":5.5}'),
        (1, 1, '{"athlete":"A","timestamp":"t1","hr":"152","pace":5.5}'),
        (1, 2, '{"athlete":"A","timestamp":"t1","hr":150}'),
        (1, 3, '{"athlete":"A","timestamp":"","hr":150,"pace":true}'),
        (1, 4, "{bad"),
        (1, 5, '{"athlete":"A","timestamp":"t2","hr":150.5,"pace":null,"device":"x"}'),
    ])
    got = [r.error for r in TM.validate_vitals(msgs).orderBy("pos").collect()]
    assert got == [None, "invalid", "missing", "invalid", "malformed", "invalid"]


def test_last_write_and_change_feed(spark):
    # Made-up readings.
    msgs = _msgs(spark, [
        (1, 0, '{"athlete":"A","timestamp":"t1","hr":150,"pace":5}'),
        (2, 0, '{"athlete":"A","timestamp":"t1","hr":150.0,"pace":5}'),
        (3, 0, '{"athlete":"A","timestamp":"t1","hr":160,"pace":5}'),
        (3, 1, '{"athlete":"a","timestamp":"t1","hr":1,"pace":1}'),
    ])
    table = {(r.athlete, r.timestamp): r for r in TM.ingest_vitals_once(TM.valid_vitals(msgs)).collect()}
    assert (table[("A", "t1")].hr, table[("A", "t1")].writes, table[("A", "t1")].batch_id) == (160.0, 3, 3)
    assert ("a", "t1") in table
    feed = TM.change_feed(msgs).where(F.col("athlete") == "A").orderBy("batch_id").collect()
    assert [(r.event_name, r.hr) for r in feed] == [("INSERT", 150.0), ("MODIFY", 160.0)]


def test_activity_defaults_and_bad_keys(spark):
    # Made-up activity messages, some deliberately malformed.
    msgs = table_df(spark, "activity_messages", [
        ("m1", 1, 0, T, 1, "{}"), ("m2", 1, 1, T, 1, '{"athlete":null}'), ("m3", 1, 2, T, 1, '{"athlete":7}'),
        ("m4", 1, 3, T, 1, '{"athlete":"A","activity":null,"status":""}'), ("m5", 1, 4, T, 1, "[1]")])
    got = {r.msg_id: r for r in TM.normalize_activity(msgs).collect()}
    assert (got["m1"].athlete_id, got["m1"].training_timestamp, got["m1"].activity, got["m1"].status,
            got["m1"].error) == ("Unknown", TM.UNDATED, "N/A", "Processed", None)
    assert got["m2"].error == "bad_key" and got["m3"].error == "bad_key"
    assert (got["m4"].activity, got["m4"].status, got["m4"].error) == (None, "", None)
    assert (got["m5"].error, got["m5"].athlete_id) == ("malformed", None)


def test_zscore_threshold_is_strict(spark):
    rows = [(1, i, "A", "t", [hr, 5.0]) for i, hr in enumerate([0.0] * 8 + [10.0, -10.0])]
    df = spark.createDataFrame(rows, "batch_id long, pos int, athlete string, timestamp string, features array<double>")
    scores = {r.pos: r.score for r in TM.zscore_flags(df, 0.0).collect()}
    assert set(scores) == {8, 9}
    flat = spark.createDataFrame([(1, 0, "A", "t", [1.0, 1.0])] * 3,
                                 "batch_id long, pos int, athlete string, timestamp string, features array<double>")
    assert TM.zscore_flags(flat).count() == 0


def test_quantiles_are_actual_values(spark, sf001):
    q = TM.hr_quantiles_approx(spark, sf001)
    table = TM.vitals_ingest(spark, sf001)
    assert q.where(F.col("hr_p50") > F.col("hr_p95")).count() == 0
    values = table.select("athlete", F.col("hr").alias("hr_p50"))
    assert q.join(values, ["athlete", "hr_p50"], "left_anti").count() == 0


def test_change_feed_same_for_any_bucketing(spark, sf001):
    valid = TM.valid_vitals(spark.read.parquet(f"{sf001}/vitals_messages.parquet").distinct())
    base = TM.derive_changes(valid, bucket=F.lit(0).cast("long"))
    for width in (1, 3, 1000):
        other = TM.derive_changes(valid, bucket=F.floor(F.col("batch_id") / width).cast("long"))
        assert other.exceptAll(base).count() == 0 and base.exceptAll(other).count() == 0


def test_hot_key_changes(spark):
    # One key written many times across batches: values cycle, with repeats.
    rows = [(f"m{i}", i // 3, i % 3, T, 1,
             '{"athlete":"HOT","timestamp":"t","hr":%d,"pace":5}' % (100 + (i // 2) % 4)) for i in range(200)]
    msgs = table_df(spark, "vitals_messages", rows)
    feed = TM.change_feed(msgs).orderBy("batch_id", "pos").collect()
    hrs = [100 + (i // 2) % 4 for i in range(200)]
    expected = [("INSERT", float(hrs[0]))] + [("MODIFY", float(hrs[i])) for i in range(1, 200) if hrs[i] != hrs[i - 1]]
    assert [(r.event_name, r.hr) for r in feed] == expected


def test_previous_writes_are_found_without_a_table_of_keys(spark):
    # Nearly every key is written once, so such a table would grow with the input and be broadcast.
    rows = [(f"m{i}", i, 0, T, 1, '{"athlete":"A%d","timestamp":"t","hr":%d,"pace":5}' % (i % 90, i)) for i in range(100)]
    features = TM.reading_features(TM.change_feed(table_df(spark, "vitals_messages", rows)))
    assert sorted(r.batch_id for r in features.collect()) == list(range(90))
    assert "Join" not in features._jdf.queryExecution().executedPlan().toString()
