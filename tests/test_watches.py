"""Drift of new readings and each athlete's effort, against plain Python on made-up readings."""

import datetime as dt
import math
import random
import statistics

from relaydesk.plans import athletes, drift

D0 = dt.date(2026, 3, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def test_drift_is_the_widest_gap_to_all_earlier_readings(spark):
    rng = random.Random(5)
    rows = [("hr", day(n), float(rng.choice([rng.randint(100, 130), 120, rng.gauss(115 + n, 9)])))
            for n in (0, 1, 2, 5, 6, 7, 20, 21, 22, 40, 41) for _ in range(rng.choice([1, 3, 60]))]
    rows += [("pace", day(n), v) for n, v in [(0, 140.0), (3, 150.0), (4, 150.0), (4, 160.0)]] + [("one", day(0), 1.0)]
    df = spark.createDataFrame(rows, "feature string, day date, value double")
    got = {(r.feature, r.day): (r.day_readings, r.earlier_readings, round(r.drift, 9))
           for r in drift.daily_drift(df, ranges=7).collect()}

    want = {}
    for feature, when in {(f, d) for f, d, _ in rows}:
        now = [v for f, d, v in rows if f == feature and d == when]
        past = [v for f, d, v in rows if f == feature and d < when]
        if past:
            gap = max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in past) / len(past)) for x in now + past)
            want[feature, when] = (len(now), len(past), round(gap, 9))
    assert got == want
    assert got["pace", day(4)] == (2, 2, 0.5)
    assert drift.daily_drift(df.limit(0)).count() == 0


def test_effort_against_the_weeks_before(spark):
    rng = random.Random(6)
    rows = [("a", f"{day(n)}T0{i}:00:00Z", float(rng.randint(120, 180)), round(rng.uniform(4, 7), 2))
            for n in (0, 1, 9, 28, 29, 30, 70, 71, 200) for i in range(rng.randint(1, 5))]
    rows += [("b", f"{day(0)}T01:00:00Z", 800.0, 1.0), ("b", f"{day(2)}T01:00:00Z", 900.0, 1.0),
             ("b", f"{day(3)}T01:00:00Z", 950.0, 1.0), ("b", "yesterday", 1.0, 1.0), ("c", "2026-02-30T00:00:00Z", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "athlete string, timestamp string, hr double, pace double")
    got = {(r.athlete, r.day): r for r in athletes.effort_by_day(df).collect()}

    known = [(a, dt.date.fromisoformat(t[:10]), round(h * p, 4)) for a, t, h, p in rows if t.endswith("Z") and a != "c"]
    assert set(got) == {(a, d) for a, d, _ in known}
    for (athlete, when), row in got.items():
        now = [v for a, d, v in known if (a, d) == (athlete, when)]
        base = [v for a, d, v in known if a == athlete and 1 <= (when - d).days <= 28]
        assert (row.readings, row.baseline_readings) == (len(now), len(base))
        assert math.isclose(row.beats_per_km, statistics.fmean(now))
        assert (row.baseline is None) if not base else math.isclose(row.baseline, statistics.fmean(base))
        if len(set(base)) < 2:
            assert row.deviation is None
        else:
            off = (statistics.fmean(now) - statistics.fmean(base)) / statistics.pstdev(base)
            assert abs(row.deviation - off) < 2e-6
    assert (got["b", day(3)].baseline, got["b", day(3)].deviation) == (850.0, 2.0)
