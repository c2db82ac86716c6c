"""Added daily reports, checked against plain-Python recomputation."""

import datetime as dt
import json
from collections import Counter
from relaydesk.plans import intake as I
from relaydesk.plans import telemetry as TM


def _day(ts):
    return ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()


def _obj(body):
    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def test_alert_quality_daily(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/api_requests.parquet").where(f"route = '{I.ALERTS_ROUTE}'").distinct().collect()
    exp = Counter()
    for r in rows:
        d = r.received_at.date()
        obj = {} if r.body is None else _obj(r.body)
        ok = obj is not None and all(isinstance(obj[k], str) for k in ("subject", "message") if k in obj)
        exp[(d, "requests")] += 1
        exp[(d, "published" if ok else "refused")] += 1
        if ok:
            exp[(d, "subjects_cut")] += len(obj.get("subject", "")) > 100
            exp[(d, "default_subject")] += "subject" not in obj
            exp[(d, "default_message")] += "message" not in obj
    for r in I.alert_quality_daily(spark, sf001).collect():
        for k in ("requests", "published", "refused", "subjects_cut", "default_subject", "default_message"):
            assert r[k] == exp[(r.day, k)], (r.day, k)


def test_vitals_quarantine_daily(spark, sf001):
    checked = TM.vitals_validation(spark, sf001).join(
        spark.read.parquet(f"{sf001}/vitals_messages.parquet").select("msg_id", "batch_id", "sent_at").distinct(),
        ["msg_id", "batch_id"]).collect()
    per_day = Counter(r.sent_at.date() for r in checked)
    bad = Counter((r.sent_at.date(), r.error) for r in checked if r.error)
    got = {(r.day, r.error): (r.messages, r.day_messages) for r in TM.vitals_quarantine_daily(spark, sf001).collect()}
    assert got == {k: (v, per_day[k[0]]) for k, v in bad.items()}


def test_priority_mix_counts_accepted(spark, sf001):
    from pyspark.sql import functions as F
    total = sum(r.tickets for r in I.portal_priority_mix(spark, sf001).collect())
    assert total == I.portal_ticket_intake(spark, sf001).where(F.col("status_code") == 200).count()
